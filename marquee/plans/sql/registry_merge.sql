WITH recs AS (SELECT * FROM registry_records)
SELECT venue_code, venue_name, venue_address, city, state, region_code, sub_region_code, latitude, longitude,
    available_formats, first_tracked
FROM recs QUALIFY row_number() OVER (PARTITION BY venue_code ORDER BY file_no DESC) = 1
