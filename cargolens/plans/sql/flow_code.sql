-- Route type of every conformed case: pre-arrival, else 1 + warehouses/offshore/buffer visited, capped at 4.
WITH rows AS (
  SELECT *,
         regexp_replace(translate(regexp_replace(upper(case_no), '\s+', '', 'g'), '–—', '--'),
                        '^0+([\p{L}\p{N}])', '\1') AS sku
  FROM case_manifest
), usable AS (
  SELECT * FROM rows WHERE sku IS NOT NULL AND sku NOT IN ('', 'NAN', 'NONE', 'TOTAL')
), firsts AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_id) = 1
), hops AS (
  SELECT sku, status_location,
    (CASE WHEN hazmat_yard IS NOT NULL AND hazmat_yard <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN central_indoor IS NOT NULL AND central_indoor <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN port_indoor IS NOT NULL AND port_indoor <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN east_outdoor_yard IS NOT NULL AND east_outdoor_yard <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN port_outdoor IS NOT NULL AND port_outdoor <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN hauler_shed IS NOT NULL AND hauler_shed <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN marine_base IS NOT NULL AND marine_base <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN courier_depot IS NOT NULL AND courier_depot <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END
   + CASE WHEN overflow_yard IS NOT NULL AND overflow_yard <> TIMESTAMP '1970-01-01' THEN 1 ELSE 0 END) AS n
  FROM firsts
)
SELECT sku,
       CAST(CASE WHEN coalesce(contains(lower(regexp_replace(status_location, '\s+', ' ', 'g')), 'pre arrival'), false)
                 THEN 0 ELSE least(4, 1 + n) END AS INTEGER) AS flow_code,
       CASE WHEN coalesce(contains(lower(regexp_replace(status_location, '\s+', ' ', 'g')), 'pre arrival'), false)
            THEN 'Pre Arrival'
            ELSE ['Port → Site', 'Port → WH → Site', 'Port → WH → Offshore → Site',
                  'Port → WH → WH → Offshore → Site'][least(4, 1 + n)] END AS flow_desc
FROM hops
