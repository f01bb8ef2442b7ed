-- Final location of every conformed case in catalog spelling.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), usable AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
), firsts AS (
  SELECT *, count(*) OVER (PARTITION BY sku) - 1 AS dups FROM usable
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), k AS (
  SELECT sku, status_location,
         lower(regexp_replace(regexp_replace(status_location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS key
  FROM firsts
)
SELECT k.sku,
  CASE WHEN k.status_location IS NULL THEN 'Unknown'
       WHEN c.display_name IS NOT NULL THEN c.display_name
       WHEN k.key = 'pre arrival' THEN 'Pre Arrival'
       ELSE regexp_replace(k.status_location, '^\s+|\s+$', '', 'g') END AS final_location
FROM k LEFT JOIN site_catalog c ON lower(c.display_name) = k.key
