"""Readers and writers."""

from areastats.sources.sinks import (
    finish_replacement,
    read_table,
    remove_folder,
    replace_from_stage,
    replace_partitions,
    run_writes,
    stage,
    stage_at,
    write_documents,
    write_table,
)
from areastats.sources.tables import Tables, column_inventory, fits_broadcast, work_dir

__all__ = [
    "Tables",
    "column_inventory",
    "finish_replacement",
    "fits_broadcast",
    "read_table",
    "remove_folder",
    "replace_from_stage",
    "replace_partitions",
    "run_writes",
    "stage",
    "stage_at",
    "work_dir",
    "write_documents",
    "write_table",
]
