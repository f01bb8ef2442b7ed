-- Floor area received per (month, warehouse/offshore location), transfer destinations included.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), firsts AS (
  SELECT *, CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END AS qty,
         CASE WHEN sqm > 0 AND NOT isnan(sqm) THEN sqm ELSE 1.5 * (CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END) END AS area
  FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), long AS (
  SELECT sku, qty, area, pkg, location, ts FROM firsts
  UNPIVOT (ts FOR location IN (hazmat_yard, central_indoor, port_indoor, east_outdoor_yard, port_outdoor, hauler_shed,
                               marine_base, courier_depot, overflow_yard, site_north, site_delta, site_ridge, site_shoal))
), v AS (
  SELECT l.*, s.kind, s.list_ord, s.priority, s.display_name FROM long l JOIN site_catalog s USING (location)
  WHERE l.ts IS NOT NULL AND l.ts <> TIMESTAMP '1970-01-01'
), lanes AS (
  SELECT from_location, to_location, bool_or(whitelisted) AS w FROM transfer_lanes GROUP BY ALL
), xfer AS (
  SELECT a.sku, l.from_location, l.to_location, a.ts, a.qty
  FROM lanes l
  JOIN v a ON a.location = l.from_location
  JOIN v b ON b.sku = a.sku AND b.location = l.to_location AND CAST(a.ts AS DATE) = CAST(b.ts AS DATE)
  WHERE a.priority > b.priority OR l.w
)
SELECT strftime(ts, '%Y-%m') AS month, location, CAST(sum(CAST(area AS DECIMAL(38,9))) AS DOUBLE) AS sqm_in
FROM v WHERE kind IN ('warehouse', 'offshore') GROUP BY ALL
