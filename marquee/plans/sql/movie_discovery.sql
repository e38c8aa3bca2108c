WITH links AS (
    SELECT unnest(regexp_extract_all(html, 'movies/[a-z0-9-]+-MV(\d+)', 1)) AS movie_id, NULL AS city FROM listing_html
    UNION ALL
    SELECT unnest(regexp_extract_all(html, 'movies/[a-z0-9-]+-in-([a-z0-9-]+)-MV(\d+)', 2)),
        unnest(regexp_extract_all(html, 'movies/[a-z0-9-]+-in-([a-z0-9-]+)-MV(\d+)', 1)) FROM listing_html
)
SELECT movie_id, coalesce(list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))), []::VARCHAR[]) AS cities
FROM links GROUP BY 1
