"""Reading the landed tables and choosing work folders."""

from shelfwise.sources.feed import (
    load_sales_data,
    read_corrections,
    read_holidays,
    read_observations,
    table_path,
)
from shelfwise.sources.workspace import new_work_dir, shared_root

__all__ = [
    "load_sales_data", "new_work_dir", "read_corrections", "read_holidays",
    "read_observations", "shared_root", "table_path",
]
