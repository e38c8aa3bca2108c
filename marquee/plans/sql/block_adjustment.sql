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
chain_groups AS (
    SELECT run_id, source, date_for, variant_key, chain, count(*) AS shows,
        printf('%.2f', sum(gross::DECIMAL(18, 2))::DOUBLE)::DOUBLE AS gross,
        sum(sold)::BIGINT AS sold, sum(total_seats)::BIGINT AS total_seats,
        count(DISTINCT venue) AS venues,
        count_if(occ >= 50 AND occ < 98) AS fastfilling, count_if(occ >= 98) AS housefull,
        CASE WHEN sum(total_seats) <> 0
            THEN printf('%.2f', sum(sold) / sum(total_seats) * 100)::DOUBLE ELSE 0 END AS occupancy
    FROM prep GROUP BY ALL
),
chains AS (
    SELECT *,
        CASE WHEN upper(chain) LIKE '%CINEPOLIS%' THEN 0.0325
            WHEN upper(chain) LIKE '%PVR%' THEN 0.005
            WHEN upper(chain) LIKE '%INOX%' THEN 0.0 END AS rate,
        upper(chain) LIKE '%CINEPOLIS%' OR upper(chain) LIKE '%PVR%' OR upper(chain) LIKE '%INOX%' AS is_pic
    FROM chain_groups
),
adjusted AS (
    SELECT *,
        CASE WHEN sold > 0 AND rate > 0 AND total_seats > 0
            THEN greatest(0, round_even(sold - total_seats * rate, 0))::BIGINT ELSE sold END AS sold_adj
    FROM chains
),
chain_summary AS (
    SELECT *,
        CASE WHEN sold > 0 AND rate > 0 AND total_seats > 0
            THEN printf('%.2f', greatest(0.0, sold_adj * (gross / sold)))::DOUBLE ELSE gross END AS gross_adj
    FROM adjusted
)
SELECT run_id, source, date_for, variant_key, chain, sold_adj, gross_adj FROM chain_summary
