WITH matched AS (
    SELECT district_movie_id, max(variant_key) AS k FROM movie_matches
    WHERE variant_key IS NOT NULL AND variant_key <> '' GROUP BY 1
)
SELECT s.run_id, s.file_name, s.pos, s.district_movie_id,
    coalesce(m.k, coalesce(s.movie, 'Unknown') || ' [District | ' || coalesce(nullif(trim(s.language), ''), 'Unknown') || ']')
        AS variant_key
FROM show_rows s LEFT JOIN matched m ON s.district_movie_id = m.district_movie_id
WHERE s.source = 'District'
