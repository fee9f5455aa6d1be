"""Readers for the platform's raw tables, delimited files, text files and streams."""

from coursepulse.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from coursepulse.sources.files import (
    read_csv_header,
    read_csv_inferred,
    read_csv_positional,
    read_text_lines,
)

__all__ = [
    "TABLE_SCHEMAS",
    "read_table",
    "stream_table",
    "read_csv_header",
    "read_csv_inferred",
    "read_csv_positional",
    "read_text_lines",
]
