-- Distinct raw case keys with their canonical key and row count.
SELECT case_no AS raw_key,
       regexp_replace(
         translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
         '^0+([\p{L}\p{N}])', '\1') AS sku,
       count(*) AS rows
FROM case_manifest
WHERE case_no IS NOT NULL
GROUP BY case_no
