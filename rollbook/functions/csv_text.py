"""Column expressions for CSV text whose schema is known only from its header.

Spark's CSV functions require one schema for all rows, but every export and tab has its own header, so
these functions operate on arrays of cells instead. Cells are delimited by commas and records by LF or
CRLF. Cells may be enclosed in double quotes, with embedded quotes escaped by doubling. The regexes never
backtrack, so cells of any length are parsed in linear time and constant stack space.
"""

from __future__ import annotations

import csv
import io
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\r?\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)
_CELL_PARTS_PATTERN = r'\G(?:"((?:[^"]++|"")*+)")?+([^,]*+),'

# Temporary cell delimiter used while escaping quotes. Random, like a MIME boundary, to avoid collisions with the data.
_SPLIT_SENTINEL = f"<{secrets.token_urlsafe(12)}>"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping empty lines and a leading byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def extract_header_record(text: Column | str) -> Column:
    """Return the header record of CSV text, or null if the text has no records."""
    return F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 1), F.lit(""))


def split_cells(record: Column | str) -> Column:
    """Split a record into unquoted, untrimmed cells. A quote that doesn't start its cell is treated as a literal."""
    quoted_parts, bare_parts = (
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(_CELL_PARTS_PATTERN), group
        )
        for group in (1, 2)
    )
    cells = F.zip_with(
        quoted_parts,
        bare_parts,
        lambda head, tail: F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail),
    )
    return F.when(F.contains(record, F.lit('"')), cells).otherwise(F.split(record, ","))


def get_cell_by_heading(
    heading: Column | str,
    headings: Column | str = "headings",
    cells: Column | str = "cells",
) -> Column:
    """Return the cell under the first matching header, or null if the cell is empty or either one is missing."""
    position = F.array_position(headings, heading).cast("int") - 1
    return F.nullif(F.get(cells, position), F.lit(""))


def join_cells(cells: Column | str) -> Column:
    """Serialize an array of cells as a CSV record, writing nulls as empty cells.

    If any cell needs quoting, all cells are quoted. This takes a few passes over the whole record, which is much
    faster than checking each cell. A single empty cell is also quoted so that it isn't parsed as an empty line.
    """
    delimited = F.array_join(cells, _SPLIT_SENTINEL, "")
    escaped = F.replace(
        F.replace(delimited, F.lit('"'), F.lit('""')),
        F.lit(_SPLIT_SENTINEL),
        F.lit('","'),
    )
    needs_quotes = delimited.rlike(r'[",\r\n]|\A\z')
    return F.when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.array_join(cells, ",", "")
    )


def format_header_line(headings: Iterable[str]) -> str:
    """Format column names as a CSV header record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(headings)
    return buffer.getvalue().removesuffix("\r\n")
