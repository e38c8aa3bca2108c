WITH norm AS (
    SELECT run_id, file_name, pos, mode, captured_at, landed_at,
        coalesce(source, 'BMS') AS source,
        CASE WHEN movie IS NULL OR movie = '' THEN 'Unknown' ELSE movie END AS movie,
        CASE WHEN venue IS NULL OR venue = '' THEN 'Unknown' ELSE venue END AS venue,
        CASE WHEN chain IS NULL OR chain = '' THEN 'Unknown' ELSE chain END AS chain,
        CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city,
        CASE WHEN state IS NULL OR state = '' THEN 'Unknown' ELSE state END AS state,
        coalesce(address, '') AS address, coalesce(time, '') AS time, coalesce(audi, '') AS audi,
        coalesce(session_id, '') AS session_id,
        coalesce(total_seats, 0) AS total_seats, coalesce(sold, 0) AS sold,
        coalesce(available, 0) AS available, coalesce(gross, 0) AS gross,
        date_code, mins_left, district_movie_id, language
    FROM show_rows
),
dedup AS (
    SELECT * FROM norm
    QUALIFY row_number() OVER (PARTITION BY run_id, venue, time, session_id, audi ORDER BY file_name, pos, landed_at) = 1
),
matched AS (
    SELECT district_movie_id, max(variant_key) AS k FROM movie_matches
    WHERE variant_key IS NOT NULL AND variant_key <> '' GROUP BY 1
),
prep AS (
    SELECT d.*, strptime(d.date_code, '%Y%m%d')::DATE AS date_for,
        CASE WHEN d.source = 'District' THEN coalesce(m.k, d.movie || ' [District | ' ||
            coalesce(nullif(trim(d.language), ''), 'Unknown') || ']') ELSE d.movie END AS variant_key,
        CASE WHEN d.total_seats <> 0 THEN d.sold / d.total_seats * 100 ELSE 0 END AS occ
    FROM dedup d LEFT JOIN matched m ON d.source = 'District' AND d.district_movie_id = m.district_movie_id
    WHERE d.date_code IS NOT NULL AND d.date_code <> ''
      AND (NOT (d.source = 'BMS' AND d.mode = 'daily') OR d.mins_left IS NULL OR d.mins_left <= 180)
),
per_state AS (
    SELECT run_id, source, date_for, variant_key, city, state, sum(gross::DECIMAL(18, 2)) AS g,
        min(struct_pack(m := movie, c := city, v := venue, t := time, f := file_name, p := pos)) AS first_row
    FROM prep GROUP BY ALL
),
dominant AS (
    SELECT run_id, source, date_for, variant_key, city, arg_min(state, struct_pack(ng := -g, fr := first_row)) AS state
    FROM per_state GROUP BY ALL
)
SELECT run_id, source, date_for, variant_key, city, state, CASE
        WHEN lower(trim(state)) IN ('delhi', 'uttar pradesh', 'haryana', 'punjab', 'rajasthan', 'madhya pradesh',
            'chhattisgarh', 'bihar', 'jharkhand', 'uttarakhand', 'himachal pradesh', 'jammu and kashmir',
            'jammu & kashmir', 'chandigarh', 'ladakh') THEN 'North'
        WHEN lower(trim(state)) IN ('tamil nadu', 'karnataka', 'kerala', 'telangana', 'andhra pradesh', 'puducherry',
            'lakshadweep') THEN 'South'
        WHEN lower(trim(state)) IN ('maharashtra', 'gujarat', 'goa', 'daman and diu',
            'dadra and nagar haveli and daman and diu') THEN 'West'
        WHEN lower(trim(state)) IN ('west bengal', 'odisha', 'assam', 'meghalaya', 'nagaland', 'manipur', 'tripura',
            'mizoram', 'arunachal pradesh', 'sikkim', 'andaman and nicobar') THEN 'East'
        ELSE 'Other' END AS region FROM dominant
