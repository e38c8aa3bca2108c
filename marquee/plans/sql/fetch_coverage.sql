WITH dates AS (
    SELECT run_id, strftime(CAST(as_of + INTERVAL 330 MINUTE AS DATE) + CAST(n AS INTEGER), '%Y%m%d') AS date_code
    FROM capture_runs, range(4) AS days(n)
    WHERE feed = 'venue_feed' AND (mode = 'advance') = (n > 0)
),
movies AS (SELECT DISTINCT unnest(regexp_extract_all(html, 'movies/[a-z0-9-]+-MV(\d+)', 1)) AS movie_id FROM listing_html),
slugs AS (SELECT DISTINCT catalog, region_slug FROM city_catalog WHERE region_slug <> ''),
expected AS (
    SELECT 'venue_feed' AS feed, run_id, venue_code AS target, date_code AS part
    FROM dates, (SELECT DISTINCT venue_code FROM registry_records)
    UNION ALL
    SELECT 'movie_feed', run_id, movie_id, region_slug
    FROM capture_runs, movies, slugs WHERE feed = 'movie_feed' AND catalog = 'B'
    UNION ALL
    SELECT 'catalog', run_id, region_slug, ''
    FROM (SELECT DISTINCT run_id FROM catalog_payloads), slugs WHERE catalog = 'A'
),
bodies AS (
    SELECT run_id, movie_id, city_slug, http_status,
        CASE WHEN ltrim(body) LIKE '{%' THEN body
        ELSE regexp_extract(body, '<script id="__NEXT_DATA__" type="application/json">([\s\S]*?)</script>', 1) END AS content
    FROM movie_pages
),
usable AS (
    SELECT 'venue_feed' AS feed, run_id, venue_code AS target, date_code AS part
    FROM venue_payloads WHERE ltrim(body) LIKE '{%' AND json_valid(body)
    UNION
    SELECT 'movie_feed', run_id, movie_id, city_slug
    FROM bodies WHERE http_status = 404 OR http_status = 200 AND json_valid(content)
    UNION
    SELECT 'catalog', run_id, city_slug, ''
    FROM catalog_payloads WHERE http_status = 200 AND ltrim(body) LIKE '{%' AND json_valid(body)
)
SELECT e.feed, e.run_id, count(*) AS expected, count(u.feed) AS usable, count(*) - count(u.feed) AS missing
FROM expected e LEFT JOIN usable u USING (feed, run_id, target, part)
GROUP BY ALL
