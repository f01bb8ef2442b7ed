-- Monthly storage charges: running stock x monthly rate, month totals and a TOTAL row per month.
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
), outs AS (
  SELECT a.sku, l.from_location AS location, a.ts, a.area FROM lanes l
  JOIN v a ON a.location = l.from_location
  JOIN v b ON b.sku = a.sku AND b.location = l.to_location AND CAST(a.ts AS DATE) = CAST(b.ts AS DATE)
  WHERE a.priority > b.priority OR l.w
  UNION ALL
  SELECT w.sku, w.location,
         (SELECT min(s.ts) FROM v s WHERE s.sku = w.sku AND s.kind = 'site' AND s.ts > w.ts) AS ts, w.area
  FROM v w
  WHERE w.kind IN ('warehouse', 'offshore')
    AND NOT EXISTS (SELECT 1 FROM xfer x WHERE x.sku = w.sku AND x.from_location = w.location)
), area_out AS (
  SELECT strftime(ts, '%Y-%m') AS month, location, CAST(sum(CAST(area AS DECIMAL(38,9))) AS DOUBLE) AS sqm_out FROM outs WHERE ts IS NOT NULL GROUP BY ALL
), area_in AS (
  SELECT strftime(ts, '%Y-%m') AS month, location, CAST(sum(CAST(area AS DECIMAL(38,9))) AS DOUBLE) AS sqm_in FROM v
  WHERE kind IN ('warehouse', 'offshore') GROUP BY ALL
), ledger AS (
  SELECT m.month, s.location, s.capacity_sqm AS capacity, s.rate_sqm_month AS rate,
         coalesce(CAST(i.sqm_in AS DECIMAL(38,9)), 0) AS sqm_in, coalesce(CAST(o.sqm_out AS DECIMAL(38,9)), 0) AS sqm_out
  FROM (SELECT month FROM area_in UNION SELECT month FROM area_out) m
  JOIN site_catalog s ON s.kind IN ('warehouse', 'offshore')
  LEFT JOIN area_in i ON i.month = m.month AND i.location = s.location
  LEFT JOIN area_out o ON o.month = m.month AND o.location = s.location
), stocked AS (
  SELECT *, sqm_in - sqm_out AS net,
         sum(sqm_in - sqm_out) OVER (PARTITION BY location ORDER BY month ROWS UNBOUNDED PRECEDING) AS stock
  FROM ledger
), charged AS (
  SELECT month, location, stock, CAST(rate AS DECIMAL(38,9)) AS rate, stock * CAST(rate AS DECIMAL(38,9)) AS charge,
         CAST(round(CAST(stock * 100 / CAST(capacity AS DECIMAL(12,3)) AS DECIMAL(38,9)), 2) AS DOUBLE) AS utilisation_pct
  FROM stocked
)
SELECT month, location, CAST(stock AS DOUBLE) AS stock, CAST(rate AS DOUBLE) AS rate, CAST(charge AS DOUBLE) AS charge,
       CAST(sum(charge) OVER (PARTITION BY month) AS DOUBLE) AS month_total, utilisation_pct
FROM charged
UNION ALL
SELECT month, 'TOTAL', CAST(sum(stock) AS DOUBLE), 0.0, CAST(sum(charge) AS DOUBLE), CAST(sum(charge) AS DOUBLE), 0.0
FROM charged GROUP BY month
