"""Column expressions that clean keys and shipment codes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, as Java regex.
_WS = r"(?U)\s"
# En dash and em dash, written as '-' in keys and codes.
_DASHES = "–—"

# Cleaned keys that are not a case: blanks and spreadsheet junk rows.
JUNK_KEYS = ("", "NAN", "NONE", "TOTAL")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col) -> Column:
    """Trim leading and trailing Unicode whitespace (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")


def normalize_sku(col) -> Column:
    """Canonical case key.

    Upper-case, drop every whitespace character, en/em dash to '-', then drop a
    leading run of zeros when a letter or digit follows ('000' keeps one '0').
    Null stays null.
    """
    s = F.upper(_c(col))
    s = F.regexp_replace(s, rf"{_WS}+", "")
    s = F.translate(s, _DASHES, "--")
    return F.regexp_replace(s, r"^0+(?=[\p{L}\p{N}])", "")


def is_junk_key(sku: Column) -> Column:
    """True when a cleaned key is unusable (null, empty, NAN, NONE, TOTAL)."""
    return sku.isNull() | sku.isin(*JUNK_KEYS)


def code_norm(col) -> Column:
    """Normal form of a shipment code used to join cases and invoices.

    Upper-case, en/em dash to '-', keep only A-Z, 0-9 and '-', collapse '-'
    runs, trim edge dashes; an empty result is null.
    """
    s = F.translate(F.upper(_c(col)), _DASHES, "--")
    s = F.regexp_replace(s, r"[^A-Z0-9-]", "")
    s = F.regexp_replace(s, r"-{2,}", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.nullif(s, F.lit(""))


def strict_code(col) -> Column:
    """Strict form: upper-case, keep letters, digits, '_' and '-', collapse '-' runs."""
    s = F.regexp_replace(F.upper(_c(col)), r"[^\p{L}\p{N}_-]", "")
    return F.regexp_replace(s, r"-{2,}", "-")


def light_code(col) -> Column:
    """Light form: trim, upper-case, drop spaces, collapse '-' runs; other characters kept."""
    s = F.upper(trim_ws(col))
    s = F.regexp_replace(s, " ", "")
    return F.regexp_replace(s, r"-{2,}", "-")


def code_parts(strict: Column, n: int = 5) -> list:
    """First ``n`` non-empty '-' parts of a strict code; NAN/NONE parts are null."""
    parts = F.filter(F.split(strict, "-"), lambda p: p != F.lit(""))
    out = []
    for i in range(n):
        p = F.get(parts, i)
        out.append(F.when(p.isin("NAN", "NONE"), F.lit(None).cast("string")).otherwise(p))
    return out


def first_parts_key(code: Column, n: int = 4) -> Column:
    """The first ``n`` '-' parts of a normalised code joined by '-' (join key)."""
    return F.array_join(F.slice(F.split(code, "-"), 1, n), "-")


def _pad4(tok: Column) -> Column:
    return F.when(F.length(tok) < 4, F.lpad(tok, 4, "0")).otherwise(tok)


def expand_codes(raw: Column) -> Column:
    """Array of the full shipment codes named by a comma-shorthand code.

    ``X-L-HE-0087,88`` names ``X-L-HE-0087`` and ``X-L-HE-0088``;
    ``X-L-HE-0325-1,0325-2`` names ``X-L-HE-0325-1`` and ``X-L-HE-0325-2``.
    Without a comma the (upper-cased, whitespace-free) code is returned alone.
    """
    s = F.regexp_replace(F.upper(raw), rf"{_WS}+", "")
    tokens = F.split(s, ",")
    base = F.get(tokens, 0)
    base_parts = F.split(base, "-")
    prefix = F.concat(F.array_join(F.slice(base_parts, 1, 3), "-"), F.lit("-"))
    fifth = F.get(base_parts, 4)
    suffix = F.when(fifth.isNotNull(), F.concat(F.lit("-"), fifth)).otherwise(F.lit(""))

    def expand(tok: Column) -> Column:
        return (
            F.when(tok.rlike(r"^[0-9]+$"), F.concat(prefix, _pad4(tok), suffix))
            .when(
                tok.rlike(r"^[0-9]+-[0-9]+$"),
                F.concat(prefix, _pad4(F.regexp_extract(tok, r"^([0-9]+)-", 1)), F.lit("-"),
                         F.regexp_extract(tok, r"-([0-9]+)$", 1)),
            )
            .otherwise(tok)
        )

    later = F.transform(F.filter(F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), lambda t: t != F.lit("")), expand)
    expanded = F.array_distinct(F.concat(F.array(base), later))
    return F.when(~s.contains(","), F.array(s)).otherwise(expanded)


def expand_short_codes(raw: Column) -> Column:
    """Array of four-digit shipment-number tokens of a combined code.

    The base number is the first run of three or more digits of the first
    token, padded to four. A later token's leading digits: two characters
    borrow the base's first two; three or more are padded to four; one is
    dropped. No base number gives an empty array.
    """
    tokens = F.transform(F.split(raw, ","), lambda t: trim_ws(t))
    base_digits = F.regexp_extract(F.get(tokens, 0), r"([0-9]{3,})", 1)
    base = _pad4(base_digits)

    def short(tok: Column) -> Column:
        d = F.regexp_extract(tok, r"^([0-9]*)", 1)
        return (
            F.when(F.length(d) == 2, F.concat(F.substring(base, 1, 2), d))
            .when(F.length(d) >= 3, _pad4(d))
        )

    later = F.filter(F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))), short), lambda t: t.isNotNull())
    return F.when(base_digits == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(F.array(base), later))
    )


def location_key(col) -> Column:
    """Comparison form of a location text: trimmed, whitespace runs collapsed, lower-case."""
    return F.lower(F.regexp_replace(trim_ws(col), rf"{_WS}+", " "))


def code_number(code) -> Column:
    """Trailing digits of a code without leading zeros ('0014' -> '14'); unchanged when there are none."""
    c = _c(code)
    digits = F.regexp_extract(c, r"([0-9]+)$", 1)
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return F.when(digits == F.lit(""), c).otherwise(stripped)
