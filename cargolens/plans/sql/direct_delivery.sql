-- Site visits of conformed cases routed straight from port to site (flow code 1).
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), usable AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
), firsts AS (
  SELECT *, count(*) OVER (PARTITION BY sku) - 1 AS dups FROM usable
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), direct AS (
  SELECT * FROM firsts
  WHERE NOT coalesce(contains(lower(regexp_replace(status_location, '\s+', ' ', 'g')), 'pre arrival'), false)
    AND (hazmat_yard IS NOT NULL AND hazmat_yard <> TIMESTAMP '1970-01-01')::INT + (central_indoor IS NOT NULL AND central_indoor <> TIMESTAMP '1970-01-01')::INT + (port_indoor IS NOT NULL AND port_indoor <> TIMESTAMP '1970-01-01')::INT + (east_outdoor_yard IS NOT NULL AND east_outdoor_yard <> TIMESTAMP '1970-01-01')::INT + (port_outdoor IS NOT NULL AND port_outdoor <> TIMESTAMP '1970-01-01')::INT + (hauler_shed IS NOT NULL AND hauler_shed <> TIMESTAMP '1970-01-01')::INT + (marine_base IS NOT NULL AND marine_base <> TIMESTAMP '1970-01-01')::INT + (courier_depot IS NOT NULL AND courier_depot <> TIMESTAMP '1970-01-01')::INT + (overflow_yard IS NOT NULL AND overflow_yard <> TIMESTAMP '1970-01-01')::INT = 0
), long AS (
  SELECT sku, CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END AS qty, site, ts FROM direct
  UNPIVOT (ts FOR site IN (site_north, site_delta, site_ridge, site_shoal))
)
SELECT sku, site, ts, strftime(ts, '%Y-%m') AS month, CAST(qty AS INTEGER) AS qty
FROM long WHERE ts IS NOT NULL AND ts <> TIMESTAMP '1970-01-01'
