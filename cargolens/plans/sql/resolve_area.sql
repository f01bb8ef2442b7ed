-- Floor area per conformed case: stated when positive, else 1.5 per package.
WITH rows AS (
  SELECT *, regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                           '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), usable AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
), firsts AS (
  SELECT *, count(*) OVER (PARTITION BY sku) - 1 AS dups FROM usable
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
)
SELECT sku,
  CASE WHEN sqm > 0 AND NOT isnan(sqm) THEN sqm ELSE 1.5 * (CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END) END
    AS sqm_resolved,
  CASE WHEN sqm > 0 AND NOT isnan(sqm) THEN 'ACTUAL' ELSE 'ESTIMATED' END AS sqm_source
FROM firsts
