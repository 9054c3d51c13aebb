"""Readers and writers for the research stages.

Stages are stored as Parquet (columnar, typed, pruned on read); vendor
extracts and report exports are CSV text.  Every writer replaces earlier
output, so rerunning a job after a failure gives the same files.
"""

from alphaloom.sources.tables import load_table, table_path
from alphaloom.sources.stages import (
    read_stage,
    write_stage,
    write_partitioned_by_year,
    read_year_slice,
    scratch_dir,
)

__all__ = [
    "load_table",
    "table_path",
    "read_stage",
    "write_stage",
    "write_partitioned_by_year",
    "read_year_slice",
    "scratch_dir",
]
