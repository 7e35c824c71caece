"""Decode stored MIME messages in Arrow batches using Python's standard email parser."""

from __future__ import annotations

import email
import sys
from collections.abc import Iterable, Iterator
from email.errors import MessageError
from email.headerregistry import HeaderRegistry
from email.message import Message

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rollbook.scaling.joins import repartition_small_scan

_MESSAGE_SCHEMA = (
    "message_id bigint, course string, received_at timestamp_ntz, seen boolean, "
    "sender string, subject string, bodies array<string>"
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_messages(mailbox_df: DataFrame) -> DataFrame:
    """Parse ``raw_message`` into ``sender``, ``subject`` and ``bodies`` (the decoded plain-text parts).

    Supports batch and streaming DataFrames. An unparseable message gets a null sender and subject and no bodies.
    Filter the mailbox first, because Spark cannot push predicates down through ``mapInArrow``.
    """
    raw_df = mailbox_df.selectExpr(
        "message_id",
        "course",
        "received_at",
        "coalesce(seen, false) AS seen",
        "binary(raw_message) AS raw",
    )
    return repartition_small_scan(raw_df, "message_id").mapInArrow(
        _decode_batches, _MESSAGE_SCHEMA
    )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoded_type = pa.struct(
        {"sender": pa.string(), "subject": pa.string(), "bodies": pa.list_(pa.string())}
    )
    for batch in batches:
        decoded = pa.array(
            [_decode_message(raw) for raw in batch["raw"].to_pylist()], decoded_type
        )
        metadata = batch.drop_columns("raw")
        yield pa.record_batch(
            [*metadata.columns, *decoded.flatten()],
            [*metadata.column_names, *decoded_type.names],
        )


def _decode_message(raw: bytes) -> tuple[str | None, str | None, list[str]]:
    try:
        message = email.message_from_bytes(raw)
        bodies = [
            _decode_body(part)
            for part in message.walk()
            if part.get_content_type() == "text/plain"
        ]
        return (
            _decode_header(message, "from"),
            _decode_header(message, "subject"),
            bodies,
        )
    except (
        MessageError,
        LookupError,
        ValueError,
        TypeError,
        AttributeError,
        RecursionError,
    ):
        return None, None, []


def _decode_header(message: Message, name: str) -> str | None:
    value = next(
        (value for key, value in message.raw_items() if key.lower() == name), None
    )
    if value is None:
        return None
    unfolded = value.replace("\r", "").replace("\n", "")
    if "=?" in unfolded:
        # Parse as an unstructured header, because the address parser would also reformat the sender.
        unfolded = str(HeaderRegistry(use_default_map=False)(name, unfolded))
    return unfolded.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def _decode_body(part: Message) -> str:
    payload = part.get_payload(decode=True) or b""
    try:
        text = payload.decode(part.get_content_charset("us-ascii"), "replace")
    except (LookupError, ValueError):
        text = payload.decode("utf-8", "replace")
    # Some charsets can produce lone surrogates, which Arrow rejects.
    text = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text.replace("\r\n", "\n").rstrip()
