"""Readers and writers for the raw inputs and the outputs of the jobs."""

from kestrel.sources.tables import read_table
from kestrel.sources.lines import read_lines, read_text_dump
from kestrel.sources.snapshots import read_snapshot_export, write_snapshot_export
from kestrel.sources.predictions import read_prediction_log, read_prediction_log_stream

__all__ = [
    "read_lines",
    "read_prediction_log",
    "read_prediction_log_stream",
    "read_snapshot_export",
    "read_table",
    "read_text_dump",
    "write_snapshot_export",
]
