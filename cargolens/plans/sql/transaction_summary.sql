-- Cases overall, per vendor and per flow code of the conformed case table, with shares.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), firsts AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), c AS (
  SELECT coalesce(upper(regexp_replace(vendor, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS vendor,
    CASE WHEN coalesce(contains(lower(regexp_replace(status_location, '\s+', ' ', 'g')), 'pre arrival'), false) THEN 0
         ELSE least(4, 1
           + (hazmat_yard IS NOT NULL AND hazmat_yard <> TIMESTAMP '1970-01-01')::INT
           + (central_indoor IS NOT NULL AND central_indoor <> TIMESTAMP '1970-01-01')::INT
           + (port_indoor IS NOT NULL AND port_indoor <> TIMESTAMP '1970-01-01')::INT
           + (east_outdoor_yard IS NOT NULL AND east_outdoor_yard <> TIMESTAMP '1970-01-01')::INT
           + (port_outdoor IS NOT NULL AND port_outdoor <> TIMESTAMP '1970-01-01')::INT
           + (hauler_shed IS NOT NULL AND hauler_shed <> TIMESTAMP '1970-01-01')::INT
           + (marine_base IS NOT NULL AND marine_base <> TIMESTAMP '1970-01-01')::INT
           + (courier_depot IS NOT NULL AND courier_depot <> TIMESTAMP '1970-01-01')::INT
           + (overflow_yard IS NOT NULL AND overflow_yard <> TIMESTAMP '1970-01-01')::INT) END AS flow
  FROM firsts
), n AS (SELECT count(*) AS total FROM c)
SELECT 'all' AS dimension, 'ALL' AS value, count(*) AS cases, round(100.0 * count(*) / any_value(total), 2) AS pct
FROM c, n
UNION ALL
SELECT 'vendor', vendor, count(*), round(100.0 * count(*) / any_value(total), 2) FROM c, n GROUP BY vendor
UNION ALL
SELECT 'flow', CAST(flow AS VARCHAR), count(*), round(100.0 * count(*) / any_value(total), 2) FROM c, n GROUP BY flow
