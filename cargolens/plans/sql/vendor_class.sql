-- Vendor part of the base code of every invoice code, and its class.
WITH codes AS (
  SELECT DISTINCT raw_code FROM invoice_lines WHERE raw_code IS NOT NULL
), base AS (
  SELECT raw_code, string_split(regexp_replace(upper(raw_code), '\s+', '', 'g'), ',')[1] AS b FROM codes
), strict AS (
  SELECT raw_code, regexp_replace(regexp_replace(upper(b), '[^\p{L}\p{N}_-]', '', 'g'), '-{2,}', '-', 'g') AS s FROM base
), parts AS (
  SELECT raw_code, list_filter(string_split(s, '-'), lambda x: x <> '')[3] AS p3 FROM strict
), v AS (
  SELECT raw_code, CASE WHEN p3 IN ('NAN', 'NONE') THEN NULL ELSE p3 END AS vendor FROM parts
)
SELECT raw_code, vendor,
       CASE WHEN vendor IN ('HE', 'SIM') THEN 'PRIMARY_VENDOR'
            WHEN vendor IN ('SCT', 'SEI', 'PPL', 'MOSB', 'ALM', 'SHU', 'NIE', 'ALS', 'SKM', 'SAS') THEN 'EXTENDED_VENDOR'
            ELSE 'NO_DATA' END AS vendor_class
FROM v
