-- One conformed row per usable case key: the row with the smallest row_id wins.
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
SELECT sku, row_id, source_file,
  nullif(regexp_replace(regexp_replace(regexp_replace(translate(upper(shipment_code), '–—', '--'), '[^A-Z0-9-]', '', 'g'),
         '-{2,}', '-', 'g'), '^-+|-+$', '', 'g'), '') AS code_norm,
  upper(regexp_replace(vendor, '^\s+|\s+$', '', 'g')) AS vendor_code,
  pkg, CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END AS qty, gw_kg, cbm, sqm, status_location,
  etd_atd, eta_ata, receipt_date,
  CASE WHEN hazmat_yard = TIMESTAMP '1970-01-01' THEN NULL ELSE hazmat_yard END AS hazmat_yard,
  CASE WHEN central_indoor = TIMESTAMP '1970-01-01' THEN NULL ELSE central_indoor END AS central_indoor,
  CASE WHEN port_indoor = TIMESTAMP '1970-01-01' THEN NULL ELSE port_indoor END AS port_indoor,
  CASE WHEN east_outdoor_yard = TIMESTAMP '1970-01-01' THEN NULL ELSE east_outdoor_yard END AS east_outdoor_yard,
  CASE WHEN port_outdoor = TIMESTAMP '1970-01-01' THEN NULL ELSE port_outdoor END AS port_outdoor,
  CASE WHEN hauler_shed = TIMESTAMP '1970-01-01' THEN NULL ELSE hauler_shed END AS hauler_shed,
  CASE WHEN marine_base = TIMESTAMP '1970-01-01' THEN NULL ELSE marine_base END AS marine_base,
  CASE WHEN courier_depot = TIMESTAMP '1970-01-01' THEN NULL ELSE courier_depot END AS courier_depot,
  CASE WHEN overflow_yard = TIMESTAMP '1970-01-01' THEN NULL ELSE overflow_yard END AS overflow_yard,
  CASE WHEN site_north = TIMESTAMP '1970-01-01' THEN NULL ELSE site_north END AS site_north,
  CASE WHEN site_delta = TIMESTAMP '1970-01-01' THEN NULL ELSE site_delta END AS site_delta,
  CASE WHEN site_ridge = TIMESTAMP '1970-01-01' THEN NULL ELSE site_ridge END AS site_ridge,
  CASE WHEN site_shoal = TIMESTAMP '1970-01-01' THEN NULL ELSE site_shoal END AS site_shoal,
  CAST((hazmat_yard IS NOT NULL AND hazmat_yard <> TIMESTAMP '1970-01-01')::INT + (central_indoor IS NOT NULL AND central_indoor <> TIMESTAMP '1970-01-01')::INT + (port_indoor IS NOT NULL AND port_indoor <> TIMESTAMP '1970-01-01')::INT + (east_outdoor_yard IS NOT NULL AND east_outdoor_yard <> TIMESTAMP '1970-01-01')::INT + (port_outdoor IS NOT NULL AND port_outdoor <> TIMESTAMP '1970-01-01')::INT + (hauler_shed IS NOT NULL AND hauler_shed <> TIMESTAMP '1970-01-01')::INT + (marine_base IS NOT NULL AND marine_base <> TIMESTAMP '1970-01-01')::INT + (courier_depot IS NOT NULL AND courier_depot <> TIMESTAMP '1970-01-01')::INT + (overflow_yard IS NOT NULL AND overflow_yard <> TIMESTAMP '1970-01-01')::INT + (site_north IS NOT NULL AND site_north <> TIMESTAMP '1970-01-01')::INT + (site_delta IS NOT NULL AND site_delta <> TIMESTAMP '1970-01-01')::INT + (site_ridge IS NOT NULL AND site_ridge <> TIMESTAMP '1970-01-01')::INT + (site_shoal IS NOT NULL AND site_shoal <> TIMESTAMP '1970-01-01')::INT AS INTEGER) AS visit_count,
  CAST(dups AS INTEGER) AS duplicate_rows
FROM firsts
