-- Strict and light forms of every distinct shipment code.
WITH raw AS (
  SELECT shipment_code AS raw_code FROM case_manifest WHERE shipment_code IS NOT NULL
  UNION SELECT raw_code FROM invoice_lines WHERE raw_code IS NOT NULL
)
SELECT raw_code,
  regexp_replace(regexp_replace(upper(raw_code), '[^\p{L}\p{N}_-]', '', 'g'), '-{2,}', '-', 'g') AS strict,
  regexp_replace(replace(upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')), ' ', ''), '-{2,}', '-', 'g') AS light
FROM raw
