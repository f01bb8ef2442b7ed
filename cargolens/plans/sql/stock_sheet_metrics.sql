-- Summary sheets as distinct long metric rows.
WITH r AS (SELECT * FROM stock_sheet_rows
           WHERE row_no > 1 AND sheet_name IN ('Daily_Trend', 'Monthly_Analysis', 'Warehouse_Status', 'Statistics'))
SELECT DISTINCT * FROM (
  SELECT 'daily' AS kind, NULL::VARCHAR AS item, try_strptime(trim(col_a), '%Y-%m-%d')::DATE AS obs_date,
         'SKU_Count' AS metric, TRY_CAST(trim(col_b) AS DOUBLE) AS value FROM r WHERE sheet_name = 'Daily_Trend'
  UNION ALL
  SELECT 'monthly', col_a, NULL, 'Total_IN', TRY_CAST(trim(col_b) AS DOUBLE) FROM r WHERE sheet_name = 'Monthly_Analysis'
  UNION ALL
  SELECT 'monthly', col_a, NULL, 'Total_OUT', TRY_CAST(trim(col_c) AS DOUBLE) FROM r WHERE sheet_name = 'Monthly_Analysis'
  UNION ALL
  SELECT 'warehouse', col_a, NULL, 'Current_Stock', TRY_CAST(trim(col_b) AS DOUBLE) FROM r WHERE sheet_name = 'Warehouse_Status'
  UNION ALL
  SELECT 'warehouse', col_a, NULL, 'Total_Historical', TRY_CAST(trim(col_c) AS DOUBLE) FROM r WHERE sheet_name = 'Warehouse_Status'
  UNION ALL
  SELECT 'statistic', col_a, NULL, 'value', TRY_CAST(trim(col_b) AS DOUBLE) FROM r WHERE sheet_name = 'Statistics'
)
