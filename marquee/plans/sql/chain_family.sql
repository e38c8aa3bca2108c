WITH chains AS (SELECT DISTINCT chain FROM show_rows WHERE chain IS NOT NULL)
SELECT chain, family,
    CASE family WHEN 'PVR' THEN 0.005 WHEN 'PVR INOX' THEN 0.005 WHEN 'CINEPOLIS' THEN 0.0325 WHEN 'INOX' THEN 0.0 END AS rate
FROM (SELECT chain, CASE WHEN upper(chain) LIKE '%CINEPOLIS%' THEN 'CINEPOLIS'
    WHEN upper(chain) LIKE '%PVR%' AND upper(chain) LIKE '%INOX%' THEN 'PVR INOX'
    WHEN upper(chain) LIKE '%PVR%' THEN 'PVR' WHEN upper(chain) LIKE '%INOX%' THEN 'INOX' END AS family FROM chains)
