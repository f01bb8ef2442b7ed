"""Column expressions shared by the operators."""

from .dates import exact, exact_avg, exact_sum, month_of, ntz_literal, parse_stock_date, round_half_up, whole_days_between
from .keys import (
    code_norm,
    code_number,
    code_parts,
    expand_codes,
    expand_short_codes,
    first_parts_key,
    is_junk_key,
    light_code,
    location_key,
    normalize_sku,
    strict_code,
    trim_ws,
)

__all__ = [
    "exact", "exact_avg", "exact_sum",
    "month_of", "ntz_literal", "parse_stock_date", "round_half_up", "whole_days_between", "code_norm", "code_number", "code_parts", "expand_codes",
    "expand_short_codes", "first_parts_key", "is_junk_key", "light_code", "location_key",
    "normalize_sku", "strict_code", "trim_ws",
]
