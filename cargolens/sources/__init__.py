"""Input tables: schemas, readers and rule tables."""

from .rules import Catalog, Lane, collect_bounded, lanes_from_df
from .tables import MANIFEST_LOCATION_COLUMNS, SCHEMAS, nan_to_null, read_table, table_path

__all__ = [
    "Catalog", "Lane", "collect_bounded", "lanes_from_df",
    "MANIFEST_LOCATION_COLUMNS", "SCHEMAS", "nan_to_null", "read_table", "table_path",
]
