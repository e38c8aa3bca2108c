SELECT region_slug, region_name, state_name FROM city_catalog
WHERE catalog = 'A' AND state_name IN ('Andhra Pradesh', 'Telangana') AND region_slug <> ''
