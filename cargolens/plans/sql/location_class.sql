-- Per raw status text: catalog name, storage type, delivery category, rows.
WITH s AS (
  SELECT status_location, count(*) AS cases,
         lower(regexp_replace(trim(regexp_replace(status_location, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')) AS k
  FROM case_manifest GROUP BY status_location
)
SELECT s.status_location, c.display_name AS location, coalesce(c.storage_type, 'Unknown') AS storage_type,
       CASE WHEN s.k = 'pre arrival' THEN 'PRE_ARRIVAL'
            WHEN c.kind = 'site' THEN 'SITE_DELIVERED'
            WHEN c.location IN ('central_indoor', 'port_indoor', 'east_outdoor_yard', 'port_outdoor',
                                'hauler_shed', 'marine_base') THEN 'WAREHOUSE'
            ELSE 'OTHER' END AS category,
       s.cases
FROM s LEFT JOIN site_catalog c ON lower(c.display_name) = s.k
