"""Exact substring deduplication: remove passages that occur in an earlier document (after Lee et al., 2022).

Texts are split into overlapping chunks, ``routing`` co-locates identical byte windows, and each task builds suffix
arrays over its ``shards`` to find the repeats. A passage that occurs in very many documents is salted across many
shards. Its first occurrences in those shards are then compared in an additional, much smaller pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import adaptive_join, let, pack_row, text_or_empty
from rollbook.llm.suffixes.induced_sort import MAX_LCP
from rollbook.llm.suffixes.routing import route_chunks
from rollbook.llm.suffixes.shards import (
    FINDING_SCHEMA,
    MAX_DOCUMENT_ORDER,
    find_in_shards,
)
from rollbook.llm.suffixes.workspace import Workspace
from rollbook.storage import materialize, qualify_path, get_shared_folder

_DOCUMENT_KEY = ["place", "text_hash"]
# Each pass raises the salting threshold by this factor, so the loop terminates even if a text only repeats itself.
_HOT_ANCHOR_GROWTH = 4


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. ``window_bytes`` is the minimum repeat length; the others only affect performance.

    - ``stretch_windows``: the number of windows in each chunk of text.
    - ``crowd``: the number of chunks that can share an anchor before its route is salted.
    - ``shard_bytes``: the buffered size at which a task sorts a shard.
    - ``memory_bytes``: the memory limit of each array or queue in the sort, above which it spills to disk.
    - ``scratch_folder``: a mounted path for spill files. Defaults to the session's shared folder. If that is not
      mounted (e.g. an object store), each shard is sorted in memory, using about 50 bytes per input byte.
    """

    window_bytes: int = 50
    stretch_windows: int = 4096
    crowd: int = 256
    shard_bytes: int = 2**21
    memory_bytes: int = 2**24
    scratch_folder: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.window_bytes <= MAX_LCP:
            raise ValueError(f"A window has 1 to {MAX_LCP} bytes.")


def find_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``repeats`` as byte ranges, and remaining bytes as ``kept``.

    A byte of the UTF-8 encoded text is repeated if a window covering it also occurs in a document with a smaller id.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Null text is treated as
    empty, text shorter than a window has no repeats, and text of any length is distributed across tasks. Other
    columns are not read.
    """
    repeats_df = _with_repeats(documents.select("doc_id", "text"), config)
    n_bytes = F.octet_length(text_or_empty("row.text")).cast("bigint").alias("n_bytes")
    return repeats_df.select(
        "row.doc_id",
        n_bytes,
        "repeats",
        let(_to_bytes("row.text"), _remove_ranges).alias("kept"),
    )


def drop_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return all rows with the ``find_repeats`` ranges removed from the text. Partly repeated characters are kept."""

    def remove_repeats(content: Column) -> Column:
        def align_to_char(offset: Column, step: int) -> Column:
            for _ in range(3):
                offset = let(
                    offset,
                    lambda pos: F.when(
                        _is_continuation_byte(content, pos), pos + step
                    ).otherwise(pos),
                )
            return offset

        aligned = F.transform(
            "repeats",
            lambda span: _range_struct(
                align_to_char(span["start"], 1), align_to_char(span["end"], -1)
            ),
        )
        return let(
            F.filter(aligned, lambda span: span["start"] < span["end"]),
            partial(_remove_ranges, content),
        )

    text = F.when(
        F.size("repeats") > 0, let(_to_bytes("row.text"), remove_repeats).cast("string")
    ).otherwise(F.col("row.text"))
    return (
        _with_repeats(documents, config)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_repeats(documents: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    packed_df = pack_row(
        documents,
        place=F.coalesce(F.col("doc_id"), F.lit(MAX_DOCUMENT_ORDER)),
        text_hash=F.xxhash64("text"),
    )
    ranges = F.sort_array(F.collect_set(_range_struct(F.col("start"), F.col("end"))))
    ranges_df = (
        _find_repeated_ranges(packed_df, config)
        .groupBy(_DOCUMENT_KEY)
        .agg(ranges.alias("repeats"))
    )
    merged_df = materialize(
        ranges_df.withColumn("repeats", _merge_ranges(F.col("repeats")))
    )
    return adaptive_join(packed_df, merged_df, _DOCUMENT_KEY, "left").withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )


def _find_repeated_ranges(
    packed_df: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the byte ranges of repeated windows. No two distinct ranges contain the same window."""
    window_bytes = config.window_bytes
    step = config.stretch_windows
    salt_threshold = config.crowd
    workspace = Workspace(
        config.scratch_folder or _mounted_shared_folder(packed_df.sparkSession),
        config.memory_bytes,
    )
    search_shards = partial(
        find_in_shards,
        window_bytes=window_bytes,
        shard_bytes=config.shard_bytes,
        space=workspace,
    )

    def count_windows(df: DataFrame) -> int:
        return df.agg(F.sum(F.length("bytes") - window_bytes + 1)).first()[0] or 0

    def split_into_chunks(content: Column) -> Column:
        starts = F.sequence(
            F.lit(0).cast("bigint"), F.length(content) - window_bytes, F.lit(step)
        )
        return F.transform(
            starts,
            lambda start: F.struct(
                start, F.substring(content, start + 1, step + window_bytes - 1)
            ),
        )

    texts_df = packed_df.select(
        *_DOCUMENT_KEY, _to_bytes("row.text").alias("bytes")
    ).where(F.length("bytes") >= window_bytes)
    chunks_df = texts_df.select(
        *_DOCUMENT_KEY,
        F.inline_outer(let(F.col("bytes"), split_into_chunks)).alias("start", "bytes"),
    )
    num_windows = count_windows(texts_df)
    anchor_bytes = (window_bytes + 1) // 2
    pass_dfs = []
    while num_windows or not pass_dfs:
        pass_dfs.append(
            materialize(
                route_chunks(
                    chunks_df, num_windows, window_bytes, anchor_bytes, salt_threshold
                ).mapInArrow(search_shards, FINDING_SCHEMA)
            )
        )
        chunks_df = pass_dfs[-1].where("bytes IS NOT NULL").drop("end")
        # Different windows can share a hot anchor, so later passes use the whole window as the anchor.
        num_windows = count_windows(chunks_df)
        anchor_bytes = window_bytes
        salt_threshold = salt_threshold * _HOT_ANCHOR_GROWTH
    return reduce(DataFrame.union, pass_dfs).where("bytes IS NULL")


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    scheme, _, path = qualify_path(spark, get_shared_folder(spark)).partition(":")
    return path if scheme == "file" else None


def _to_bytes(col_name: str) -> Column:
    return text_or_empty(col_name).cast("binary")


def _range_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both the starts and the ends must be in ascending order."""
    first_ranges = F.filter(
        ranges, lambda span, i: (i == 0) | (span["start"] > F.get(ranges, i - 1)["end"])
    )
    last_ranges = F.filter(
        ranges,
        lambda span, i: ~(span["end"] >= F.get(ranges, i + 1)["start"]).eqNullSafe(
            True
        ),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: _range_struct(first["start"], last["end"]),
    )


def _remove_ranges(content: Column, repeats: Column | str = "repeats") -> Column:
    """Return the bytes outside the repeated ranges. The parts are joined as strings, which Spark does not decode."""
    starts = F.array_prepend(
        F.transform(repeats, lambda span: span["end"]), F.lit(0).cast("bigint")
    )
    ends = F.array_append(
        F.transform(repeats, lambda span: span["start"]),
        F.length(content).cast("bigint"),
    )
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _is_continuation_byte(content: Column, offset: Column) -> Column:
    return F.substring(content, offset + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
