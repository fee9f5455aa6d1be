"""Decoding of message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Payload bytes as text: UTF-8, with invalid byte sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(payload.cast("string"))
