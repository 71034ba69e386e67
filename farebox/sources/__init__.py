"""Where trip data comes from and where it goes: Parquet files, catalog tables, JDBC."""

from farebox.sources.files import (
    POSITION_COLUMNS,
    data_columns,
    raw_schema_report,
    require_raw_columns,
    scan_parquet,
    with_row_position,
)
from farebox.sources.tables import (
    append_atomic,
    bulk_insert,
    current_parts,
    publish_atomic,
    publish_existing,
    read_table,
    replace_table,
    scan_table,
)

__all__ = [
    "POSITION_COLUMNS",
    "data_columns",
    "raw_schema_report",
    "require_raw_columns",
    "scan_parquet",
    "with_row_position",
    "append_atomic",
    "current_parts",
    "publish_atomic",
    "read_table",
    "bulk_insert",
    "publish_existing",
    "replace_table",
    "scan_table",
]
