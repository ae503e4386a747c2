"""Reading sources and seeds, writing and publishing tables."""

from shopmart.sources.tables import (
    load_csv,
    read_source,
    read_table,
    write_table,
)
from shopmart.sources.day_table import DayTable

__all__ = ["load_csv", "read_source", "read_table", "write_table", "DayTable"]
