-- Weighting quantity and effective handling count of every case-list row.
SELECT row_id, pkg, total_handling,
       CASE WHEN pkg IS NULL OR pkg = 0 THEN 1 ELSE pkg END AS qty,
       coalesce(total_handling, pkg, 1) AS handling
FROM case_manifest
