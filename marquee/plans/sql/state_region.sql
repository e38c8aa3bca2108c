WITH states AS (SELECT state AS s FROM show_rows WHERE state IS NOT NULL
    UNION SELECT state FROM registry_records WHERE state IS NOT NULL)
SELECT s AS state, CASE
        WHEN lower(trim(s)) IN ('delhi', 'uttar pradesh', 'haryana', 'punjab', 'rajasthan', 'madhya pradesh',
            'chhattisgarh', 'bihar', 'jharkhand', 'uttarakhand', 'himachal pradesh', 'jammu and kashmir',
            'jammu & kashmir', 'chandigarh', 'ladakh') THEN 'North'
        WHEN lower(trim(s)) IN ('tamil nadu', 'karnataka', 'kerala', 'telangana', 'andhra pradesh', 'puducherry',
            'lakshadweep') THEN 'South'
        WHEN lower(trim(s)) IN ('maharashtra', 'gujarat', 'goa', 'daman and diu',
            'dadra and nagar haveli and daman and diu') THEN 'West'
        WHEN lower(trim(s)) IN ('west bengal', 'odisha', 'assam', 'meghalaya', 'nagaland', 'manipur', 'tripura',
            'mizoram', 'arunachal pradesh', 'sikkim', 'andaman and nicobar') THEN 'East'
        ELSE 'Other' END AS region FROM states
