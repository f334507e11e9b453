"""Sources and sinks: declared-schema scans, the conforming joins of the four
shop exports, and the versioned table store the jobs write to."""

from .conform import (
    conform_catalog,
    conform_external,
    conform_normalized,
    conform_wide,
    conformed_rows,
    shop_rows,
    tagged_shop_rows,
    union_all,
    union_sources,
)
from .readers import read_source, read_sources, read_table, read_warehouse, read_warehouse_table, table_path

__all__ = [
    "conform_catalog",
    "conform_external",
    "conform_normalized",
    "conform_wide",
    "conformed_rows",
    "read_source",
    "read_sources",
    "read_table",
    "read_warehouse",
    "read_warehouse_table",
    "shop_rows",
    "table_path",
    "tagged_shop_rows",
    "union_all",
    "union_sources",
]
