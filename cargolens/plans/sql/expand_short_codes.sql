-- Four-digit shipment-number tokens of every combined invoice code.
WITH codes AS (
  SELECT DISTINCT raw_code FROM invoice_lines WHERE raw_code IS NOT NULL
), toks AS (
  SELECT raw_code, list_transform(string_split(raw_code, ','), lambda t: trim(t)) AS t FROM codes
), base AS (
  SELECT raw_code, t, regexp_extract(t[1], '([0-9]{3,})', 1) AS b FROM toks
), padded AS (
  SELECT raw_code, t, CASE WHEN length(b) < 4 THEN lpad(b, 4, '0') ELSE b END AS base FROM base WHERE b <> ''
), later AS (
  SELECT raw_code, base, regexp_extract(u.tok, '^([0-9]*)', 1) AS d
  FROM padded, unnest(t[2:]) AS u(tok)
)
SELECT raw_code, base AS token FROM padded
UNION
SELECT raw_code, CASE WHEN length(d) = 2 THEN substr(base, 1, 2) || d
                      WHEN length(d) < 4 THEN lpad(d, 4, '0') ELSE d END
FROM later WHERE length(d) >= 2
