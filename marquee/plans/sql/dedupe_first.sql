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
)
SELECT run_id, venue, time, session_id, audi, movie, date_code, sold, total_seats, gross FROM dedup
