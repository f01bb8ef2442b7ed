-- Every transfer at its source plus at most one site exit per case, with 'ALL' totals.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), firsts AS (
  SELECT *, CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END AS qty
  FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), long AS (
  SELECT sku, qty, location, ts FROM firsts
  UNPIVOT (ts FOR location IN (hazmat_yard, central_indoor, port_indoor, east_outdoor_yard, port_outdoor, hauler_shed,
                               marine_base, courier_depot, overflow_yard, site_north, site_delta, site_ridge, site_shoal))
), v AS (
  SELECT l.*, s.kind, s.list_ord, s.priority FROM long l JOIN site_catalog s USING (location)
  WHERE l.ts IS NOT NULL AND l.ts <> TIMESTAMP '1970-01-01'
), lanes AS (
  SELECT from_location, to_location, bool_or(whitelisted) AS w FROM transfer_lanes GROUP BY ALL
), xfer AS (
  SELECT a.sku, l.from_location, l.to_location, a.ts, a.qty
  FROM lanes l
  JOIN v a ON a.location = l.from_location
  JOIN v b ON b.sku = a.sku AND b.location = l.to_location AND CAST(a.ts AS DATE) = CAST(b.ts AS DATE)
  WHERE a.priority > b.priority OR l.w
), cand AS (
  SELECT w.sku, w.location, w.list_ord, w.qty,
         (SELECT min(s.ts) FROM v s WHERE s.sku = w.sku AND s.kind = 'site' AND s.ts > w.ts) AS exit_ts
  FROM v w
  WHERE w.kind IN ('warehouse', 'offshore')
    AND NOT EXISTS (SELECT 1 FROM xfer x WHERE x.sku = w.sku AND x.from_location = w.location)
), exits AS (
  SELECT sku, location, exit_ts AS ts, qty FROM cand WHERE exit_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY list_ord) = 1
), ev AS (
  SELECT sku, from_location AS location, ts, qty FROM xfer
  UNION ALL SELECT sku, location, ts, qty FROM exits
)
SELECT coalesce(location, 'ALL') AS location, coalesce(month, 'ALL') AS month, CAST(sum(qty) AS BIGINT) AS qty,
       count(*) AS events
FROM (SELECT location, strftime(ts, '%Y-%m') AS month, qty FROM ev) GROUP BY CUBE (location, month)
