-- Share of conformed cases whose floor area is stated (positive) versus estimated.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), firsts AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), a AS (
  SELECT count(*) FILTER (WHERE sqm > 0 AND NOT isnan(sqm)) AS actual, count(*) AS n FROM firsts
)
SELECT actual, n - actual AS estimated, round(100.0 * actual / n, 2) AS actual_pct,
       round(100.0 * (n - actual) / n, 2) AS estimated_pct, round(100.0 * actual / n, 2) AS score
FROM a
