-- First five parts of every strict shipment code.
WITH raw AS (
  SELECT shipment_code AS c FROM case_manifest WHERE shipment_code IS NOT NULL
  UNION SELECT raw_code FROM invoice_lines WHERE raw_code IS NOT NULL
), s AS (
  SELECT DISTINCT regexp_replace(regexp_replace(upper(c), '[^\p{L}\p{N}_-]', '', 'g'), '-{2,}', '-', 'g') AS strict FROM raw
), p AS (SELECT strict, list_filter(string_split(strict, '-'), lambda x: x <> '') AS parts FROM s)
SELECT strict,
  CASE WHEN parts[1] IN ('NAN', 'NONE') THEN NULL ELSE parts[1] END AS part1,
  CASE WHEN parts[2] IN ('NAN', 'NONE') THEN NULL ELSE parts[2] END AS part2,
  CASE WHEN parts[3] IN ('NAN', 'NONE') THEN NULL ELSE parts[3] END AS part3,
  CASE WHEN parts[4] IN ('NAN', 'NONE') THEN NULL ELSE parts[4] END AS part4,
  CASE WHEN parts[5] IN ('NAN', 'NONE') THEN NULL ELSE parts[5] END AS part5
FROM p
