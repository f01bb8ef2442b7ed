-- Rows and filled cells per loaded sheet and location column; key column of stock sheets.
SELECT source_file, sheet_name, column_name, rows, filled FROM (
  SELECT source_file, sheet_name, count(*) AS rows,
         count(hazmat_yard) AS hazmat_yard, count(central_indoor) AS central_indoor, count(port_indoor) AS port_indoor,
         count(east_outdoor_yard) AS east_outdoor_yard, count(port_outdoor) AS port_outdoor,
         count(hauler_shed) AS hauler_shed, count(marine_base) AS marine_base, count(courier_depot) AS courier_depot,
         count(overflow_yard) AS overflow_yard, count(site_north) AS site_north, count(site_delta) AS site_delta,
         count(site_ridge) AS site_ridge, count(site_shoal) AS site_shoal
  FROM case_manifest GROUP BY source_file, sheet_name
) UNPIVOT (filled FOR column_name IN (hazmat_yard, central_indoor, port_indoor, east_outdoor_yard, port_outdoor,
                                      hauler_shed, marine_base, courier_depot, overflow_yard, site_north,
                                      site_delta, site_ridge, site_shoal))
UNION ALL
SELECT file_name, sheet_name, 'col_b', count(*), count(*) FILTER (WHERE col_b IS NOT NULL AND trim(col_b) <> '')
FROM stock_sheet_rows WHERE row_no > 1 GROUP BY file_name, sheet_name
