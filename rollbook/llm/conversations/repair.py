"""Repair conversations stored as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

Spark groups the rows into bounded-size segments and classifies their faults; the parser receives only a role initial
and a cost per row. A typical conversation fits in one segment, so its text is shuffled once. A long conversation is
parsed in parallel, with each segment parsed from every possible starting stack. A lightweight final step then selects
the minimum-cost chain of these candidate repairs, which gives the same result as a single sequential parse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.llm.batches import map_groups, sanitize_utf8, values_of
from rollbook.llm.columns import adaptive_join, let, text_or_empty
from rollbook.llm.conversations.glr import (
    ACCEPTED,
    BOTTOM,
    DELETE,
    INSERT,
    KEEP,
    Grammar,
    Repair,
    Turn,
)
from rollbook.scaling.joins import get_shuffle_partitions, splittable_join
from rollbook.scaling.ordering import assign_range_slices, running_total
from rollbook.storage import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_PAIRS = ("su", "ua", "au")
TRUNCATION_COST = 5
SEGMENT_TURNS = 1_000
BYTES_PER_TURN = 4_096

_ASCII_WHITESPACE = " \t\n\v\f\r"
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEYS = ["key", "segment"]
_CANDIDATE_REPAIR_SCHEMA = (
    "source int, target int, cost bigint, rank int, audit string, initials string"
)
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RepairResult:
    """Conversation segments with their ``rows``, per-row ``faults`` and selected repair.

    ``whole`` holds single-segment conversations. ``parts`` holds the segments of longer ones, or is None if none exist.
    """

    whole: DataFrame
    parts: DataFrame | None
    grammar: Grammar

    @property
    def segments(self) -> DataFrame:
        """The segments of all conversations."""
        return self.whole if self.parts is None else self.whole.unionByName(self.parts)

    def summary(self, valid_pairs: Iterable[str] = VALID_ROLE_PAIRS) -> DataFrame:
        """Return ``gaps``, a row count per fault type, ``illegal``, ``cost`` and ``audit`` for each conversation.

        ``gaps`` counts the missing turn numbers between the minimum and the maximum. ``illegal`` counts adjacent rows
        whose role initials are not in ``valid_pairs``. ``audit`` lists the one-letter code of each edit, in order.
        """
        allowed_pairs = list(valid_pairs)
        segment_window = Window.partitionBy("key").orderBy("segment")

        def is_illegal(first: Column, second: Column) -> Column:
            return ~F.concat(first, second).isin(allowed_pairs)

        def count_faults(fault_type: str) -> Column:
            return F.size(F.filter("faults", lambda fault: fault == fault_type))

        turn_numbers = F.array_distinct(
            F.array_compact(F.col("rows.turn").cast("array<bigint>"))
        )
        illegal_flags = F.zip_with(
            "given", F.slice("given", 2, F.size("given")), is_illegal
        )
        segment_stats = self.segments.withColumn("numbers", turn_numbers).select(
            *_SEGMENT_KEYS,
            F.array_min("numbers").alias("least"),
            F.array_max("numbers").alias("greatest"),
            F.element_at("given", 1).alias("opening"),
            F.element_at("given", -1).alias("closing"),
            F.expr(
                "nvl(array_max(numbers) - array_min(numbers) + 1 - size(numbers), 0) AS gaps"
            ),
            *(count_faults(fault_type).alias(fault_type) for fault_type in FAULT_TYPES),
            F.size(F.filter(illegal_flags, lambda illegal: illegal)).alias("illegal"),
            "cost",
            "audit",
        )
        boundary_counts = {
            "gaps": F.col("least") - F.lag("greatest").over(segment_window) - 1,
            "illegal": is_illegal(
                F.lag("closing").over(segment_window), F.col("opening")
            ).cast("int"),
        }
        counts = segment_stats.withColumns(
            {
                name: F.col(name) + F.greatest(extra, F.lit(0))
                for name, extra in boundary_counts.items()
            }
        )
        return (
            counts.groupBy("key")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
                ),
                F.array_join(
                    F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"],
                    "",
                ).alias("audit"),
            )
            .select("key.conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", "audit")
        )

    def turns(self) -> DataFrame:
        """Return the repaired rows: ``conv_id``, 0-based ``position``, ``role``, ``text``, ``edit`` and ``turn``.

        ``turn`` is the original turn number. Inserted turns have empty text and a null ``turn``.
        """
        return self._turns_of(self.segments)

    def digests(self) -> DataFrame:
        """Return ``compute_transcript_digests`` of the repaired rows, shuffling only multi-segment conversations."""
        lines = F.transform(
            self._repaired(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        digest = F.sha2(F.array_join(lines, "\n"), 256).alias("sha256")
        whole_digests = self.whole.where("initials <> ''").select("key.conv_id", digest)
        return (
            whole_digests
            if self.parts is None
            else whole_digests.unionByName(
                compute_transcript_digests(self._turns_of(self.parts))
            )
        )

    def _turns_of(self, segments: DataFrame) -> DataFrame:
        turns = segments.select(
            "key.conv_id",
            "start",
            F.posexplode(self._repaired()).alias("number", "repaired"),
        )
        return turns.selectExpr("conv_id", "start + number AS position", "repaired.*")

    def _repaired(self) -> Column:
        """Return a segment's rows with the edits in its ``audit`` string applied."""
        role_by_initial = F.create_map(
            *(F.lit(text) for role in self.grammar.roles for text in (role[0], role))
        )

        def attach_source_row(edit: Column, edit_index: Column) -> Column:
            row_index = F.length(F.replace(F.left("audit", edit_index), F.lit(INSERT)))
            return F.struct(
                edit.alias("edit"),
                F.when(edit != INSERT, F.get("rows", row_index)).alias("row"),
            )

        def build_turn(step: Column, turn_index: Column) -> Column:
            edit = step["edit"]
            row = step["row"]
            new_role = role_by_initial[F.substring("initials", turn_index + 1, 1)]
            return F.struct(
                F.when(edit == KEEP, row["role"]).otherwise(new_role).alias("role"),
                text_or_empty(row["text"]).alias("text"),
                edit.alias("edit"),
                row["turn"].alias("turn"),
            )

        steps = F.transform(F.split("audit", ""), attach_source_row)
        return F.transform(
            F.filter(steps, lambda step: step["edit"] != DELETE), build_turn
        )


def repair_conversations(
    turns: DataFrame,
    grammar: Grammar = Grammar(),
    truncation_cost: int = TRUNCATION_COST,
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation match the grammar, breaking ties by smallest audit.

    Each row gets the first fault that applies: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if an
    earlier row has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?`` (ignoring
    trailing ASCII whitespace). Blank and duplicate rows must be deleted. A truncated row costs ``truncation_cost``
    unless it is deleted.

    Rows are sorted by turn (nulls first), then role and text. A null role or text is treated as empty, and rows with
    a null id form one conversation. Other columns are ignored. A segment holds at most ``segment_turns`` rows, with
    every ``BYTES_PER_TURN`` bytes of text counting as an extra row. Segment boundaries do not affect the result.
    """

    def fault_penalty(fault: Column) -> Column:
        return F.when(F.isnull(fault), 0).when(fault == "truncated", truncation_cost)

    role_initials = F.transform(
        "rows", lambda row: sanitize_utf8(F.left(row["role"], F.lit(1)))
    )
    parsed = materialize(
        _build_segments(turns, segment_turns)
        .withColumns(
            {"faults": F.transform("rows", _classify_fault), "given": role_initials}
        )
        .withColumn(
            "readings",
            _compute_candidate_repairs(
                grammar,
                "given",
                F.transform("faults", fault_penalty),
                "is_first",
                "is_last",
            ),
        )
    )
    is_single_segment = F.col("is_first") & F.col("is_last")
    columns = [
        *_SEGMENT_KEYS,
        "rows",
        "faults",
        "given",
        "start",
        "reading.cost",
        "reading.audit",
        "reading.initials",
    ]
    single_segment_df = parsed.where(is_single_segment).withColumns(
        {"reading": F.col("readings")[0], "start": F.lit(0).cast("bigint")}
    )
    multi_segment_df = parsed.where(~is_single_segment)
    return RepairResult(
        single_segment_df.select(columns),
        (
            None
            if multi_segment_df.isEmpty()
            else _chain_segment_repairs(multi_segment_df).select(columns)
        ),
        grammar,
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` of each ``conv_id``'s repaired turns, formatted as newline-separated ``role:text`` lines.

    Lines are hashed incrementally, so a full conversation is never held in memory.
    """
    lines = turns.select(
        "conv_id",
        "position",
        F.concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_lines.mapInArrow(
        _hash_transcript_batches,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string",
    )


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group turns into segments with ``is_first``, ``is_last`` and sorted ``rows``, flagging duplicates as ``seen``.

    The id is wrapped in a struct to make the join key null-safe.
    """
    rows = turns.select(
        F.struct("conv_id"), "turn", text_or_empty("role"), text_or_empty()
    ).toDF("key", *_TURN_SORT_COLUMNS)
    rows = rows.withColumn(
        "weight", F.expr(f"1 + octet_length(text) div {BYTES_PER_TURN}")
    )
    weights = rows.groupBy("key").agg(F.sum("weight").alias("total"))
    long_conversations = materialize(weights.where(F.col("total") > segment_turns))
    if long_conversations.isEmpty():
        return _build_single_segments(rows)
    single_segments = _build_single_segments(
        adaptive_join(rows, long_conversations, ["key"], "left_anti")
    )
    return single_segments.unionByName(
        _split_into_segments(
            adaptive_join(rows, long_conversations, ["key"]), segment_turns
        )
    )


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation. Each conversation must be known to fit in a single segment."""

    def flag_duplicates(messages: Column) -> Column:
        return F.transform(
            "rows",
            lambda row, i: row.withField(
                "seen", F.array_position(messages, messages[i]) <= i
            ),
        )

    return _collect_sorted_rows(rows, ["key"], _TURN_SORT_COLUMNS).select(
        "key",
        F.lit(0).cast("bigint").alias("segment"),
        F.lit(True).alias("is_first"),
        F.lit(True).alias("is_last"),
        let(
            F.transform("rows", lambda row: row.dropFields("turn")), flag_duplicates
        ).alias("rows"),
    )


def _split_into_segments(rows: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations of any ``total`` weight into segments. No task processes more than a range slice of one."""
    cumulative_df = running_total(
        assign_range_slices(rows, ["key"], _TURN_SORT_COLUMNS),
        ["key"],
        _TURN_SORT_COLUMNS,
        F.col("weight"),
        "reached",
    )
    cumulative_df = cumulative_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_keys = ["key", "role", "digest"]
    first_occurrences = cumulative_df.groupBy(dedup_keys).agg(
        F.min("reached").alias("first"), F.count("*").alias("copies")
    )
    flagged_df = splittable_join(
        cumulative_df, first_occurrences.where("copies > 1"), dedup_keys, "left"
    ).withColumns(
        {
            "seen": F.expr("nvl(reached > first, false)"),
            "segment": F.expr(f"(reached - weight) div {segment_turns:d}"),
        }
    )
    segments = _collect_sorted_rows(
        flagged_df,
        _SEGMENT_KEYS,
        [*_TURN_SORT_COLUMNS, "seen"],
        F.expr("bool_or(reached = total) AS is_last"),
    )
    return segments.withColumn("is_first", F.col("segment") == 0)


def _collect_sorted_rows(
    rows: DataFrame, keys: list[str], fields: list[str], *extra_aggs: Column
) -> DataFrame:
    # Parsing is expensive relative to segment size, so fix the partition count to prevent AQE from coalescing.
    groups = rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(keys)
    return groups.agg(
        F.sort_array(F.collect_list(F.struct(fields))).alias("rows"), *extra_aggs
    )


def _classify_fault(row: Column) -> Column:
    last_char = F.right(F.rtrim(row["text"], F.lit(_ASCII_WHITESPACE)), F.lit(1))
    return let(
        last_char,
        lambda char: F.when(char == "", "blank")
        .when(row["seen"], "duplicate")
        .when(~char.isin(*".!?"), "truncated"),
    )


def _compute_candidate_repairs(
    grammar: Grammar, *input_columns: Column | str
) -> Column:
    """Return a segment's best repair for each (source, target) stack pair, with its audit's sort ``rank``."""
    result_type = DataType.fromDDL(f"array<struct<{_CANDIDATE_REPAIR_SCHEMA}>>")
    arrow_type = to_arrow_type(result_type)

    def parse_segment(
        turns: tuple[Turn, ...], is_first: bool, is_last: bool
    ) -> list[tuple]:
        candidates: dict[tuple[int, int], Repair] = {
            (source, target): repair
            for source in ([BOTTOM] if is_first else grammar.stacks)
            for target, repair in grammar.repairs(turns, source, to_end=is_last).items()
        }
        if not candidates:
            raise ValueError("The grammar leaves a conversation without any repair.")
        audits = sorted({repair.audit for repair in candidates.values()})
        return [
            (*stack_pair, cost, audits.index(audit), audit, initials)
            for stack_pair, (cost, audit, initials) in candidates.items()
        ]

    def parse_batch(
        initials: pa.Array,
        penalties: pa.Array,
        first_flags: pa.Array,
        last_flags: pa.Array,
    ) -> pa.Array:
        turn_sequences = (
            tuple(map(Turn, *segment))
            for segment in zip(values_of(initials), values_of(penalties))
        )
        # Cache the parses, since most conversations share one of a few role and penalty sequences.
        return pa.array(
            map(
                lru_cache(1024)(parse_segment),
                turn_sequences,
                values_of(first_flags),
                values_of(last_flags),
            ),
            arrow_type,
        )

    return F.arrow_udf(parse_batch, result_type)(*input_columns)


def _chain_segment_repairs(segments: DataFrame) -> DataFrame:
    """Add the selected repair (``reading``) and its ``start`` position to each segment of the long conversations."""
    candidates = segments.select(
        *_SEGMENT_KEYS, F.posexplode("readings").alias("choice", "reading")
    ).select(
        *_SEGMENT_KEYS,
        "choice",
        *(f"reading.{name}" for name in ("source", "target", "cost", "rank")),
        F.length("reading.initials").alias("length"),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.sum("length").over(preceding_window), F.lit(0)).alias("start")
    selected = materialize(
        map_groups(candidates, "key", _find_min_cost_chain, candidates.schema).select(
            *_SEGMENT_KEYS, "choice", start
        )
    )
    return adaptive_join(segments, selected, _SEGMENT_KEYS).withColumn(
        "reading", F.get("readings", "choice")
    )


def _find_min_cost_chain(readings: pa.Table) -> pa.Table:
    """Select one candidate repair per segment at minimum total cost, each starting at the previous one's target stack.

    No audit of a segment is a prefix of another, so ties can be broken by comparing audit ranks segment by segment.
    """
    readings = readings.sort_by("segment")
    columns = (
        readings[name].to_numpy()
        for name in ("segment", "source", "target", "cost", "rank")
    )
    best, backpointers = {BOTTOM: (0, 0, -1)}, {}
    for _, candidates in groupby(
        zip(*columns, range(readings.num_rows)), itemgetter(0)
    ):
        next_best: dict[int, tuple] = {}
        for _, source, target, cost, rank, row in candidates:
            if source in best:
                path = (
                    best[source][0] + cost,
                    (best[source][1], rank),
                    row,
                    best[source][2],
                )
                next_best[target] = min(path, next_best.get(target, path))
        audits = sorted({audit for _, audit, _, _ in next_best.values()})
        best = {
            target: (cost, audits.index(audit), row)
            for target, (cost, audit, row, _) in next_best.items()
        }
        backpointers.update(path[2:] for path in next_best.values())
    row_indices = [best[ACCEPTED][2]]
    while backpointers[row_indices[-1]] >= 0:
        row_indices.append(backpointers[row_indices[-1]])
    return readings.take(row_indices)


def _hash_transcript_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_lines(lines: Iterator[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256(next(lines)[1])
        for _, line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    for first_batch in batches:
        lines = (
            zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
            for batch in chain([first_batch], batches)
        )
        digests = (
            (conv_id, hash_lines(conv_lines))
            for conv_id, conv_lines in groupby(
                chain.from_iterable(lines), itemgetter(0)
            )
        )
        for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
            conv_ids, hashes = zip(*digest_batch)
            yield pa.record_batch(
                {
                    "conv_id": pa.array(conv_ids, first_batch["conv_id"].type),
                    "sha256": hashes,
                }
            )
