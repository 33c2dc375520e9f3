"""Readers with declared schemas, and the writers and exports of the jobs."""

from barwise.sources.tables import read_table, table_path
from barwise.sources.sinks import (
    overwrite_partitions,
    work_dir,
)

__all__ = ["overwrite_partitions", "read_table", "table_path", "work_dir"]
