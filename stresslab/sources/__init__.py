"""Readers and writers."""

from stresslab.sources.sinks import write_json_document, write_json_report, write_score_file, write_table
from stresslab.sources.tables import dictionary_schema, read_csv_table, read_snapshots, read_table

__all__ = [
    "dictionary_schema",
    "read_csv_table",
    "read_snapshots",
    "read_table",
    "write_json_document",
    "write_json_report",
    "write_score_file",
    "write_table",
]
