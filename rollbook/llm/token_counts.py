"""Incremental token counting: update counts after edits without re-encoding the whole text.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Each document has a
segment tree whose leaves are short runs of pre-tokens, with character and token counts summed up to the root.
An edit locates its leaves by descending the character sums. Only those leaves, with one character of context on
each side, are re-encoded, and their ancestors' sums are updated. The trees are ordinary columns, so they can be
persisted with the texts and updated later.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import MissingInputError
from rollbook.llm.batches import map_texts, share
from rollbook.llm.columns import pack_row
from rollbook.llm.offsets import Rewrite, TextView

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128
TOKEN_TREE_SCHEMA = "struct<chars array<int>, tokens array<int>>"

PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN_REGEX = regex.compile(PRE_TOKEN_PATTERN)
# These pairs of adjacent characters always form a pre-token boundary, regardless of the surrounding text.
_SAFE_SPLIT_REGEX = regex.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})")
_PRE_TOKEN_CACHE_SIZE = 2**18
_MAX_LEAF_GROWTH = 4


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer that pre-tokenizes with ``PRE_TOKEN_PATTERN`` and has no special tokens."""

    ranks: Mapping[bytes, int]

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        # Bypass the cache for texts much longer than a leaf: only they can contain pre-tokens large enough to bloat it.
        count_fn = (
            self._remembered_count
            if len(text) <= _MAX_LEAF_GROWTH * LEAF_CHARS
            else self._count_pre_token
        )
        return sum(map(count_fn, _PRE_TOKEN_REGEX.findall(text)))

    def _count_pre_token(self, pre_token: str) -> int:
        return len(self._encoding.encode_ordinary(pre_token))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pre-token",
            pat_str=r"[\s\S]+",
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )

    @cached_property
    def _remembered_count(self):
        return lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._count_pre_token)


def load_tokenizer(
    spark: SparkSession, ranks_file: str | None = None
) -> Broadcast[Tokenizer]:
    """Load and broadcast a ``.tiktoken`` vocabulary, by default ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    if not ranks_file and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Give a vocabulary's path, or set TOKENIZER_DIR to the folder of {DEFAULT_RANKS_FILE}."
        )
    path = (
        Path(ranks_file)
        if ranks_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return share(spark, Tokenizer(ranks))


def with_token_trees(
    documents: DataFrame,
    tokenizer: Broadcast[Tokenizer],
    output_col: str = "token_tree",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode each text once and add its segment tree as a column. A null or empty text gets one empty leaf."""

    def build_tree(text: str) -> dict:
        return vars(
            _SegmentTree.over(
                [
                    (len(leaf), tokenizer.value.count(leaf))
                    for leaf in _split_text(text, leaf_chars)
                ]
            )
        )

    return documents.withColumn(
        output_col, map_texts(build_tree, TOKEN_TREE_SCHEMA, "text")
    )


def token_count(tree_col: str = "token_tree") -> Column:
    """Return a text's total token count, read from the root of its tree."""
    return F.col(tree_col)["tokens"][1].cast("bigint")


def apply_edits(
    documents: DataFrame,
    edits: Column | str,
    tokenizer: Broadcast[Tokenizer],
    tree_col: str = "token_tree",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply an array of ``(start, end, text)`` edits to each text and its tree, and add ``reencoded_chars``.

    All offsets refer to the original text and are clamped to its bounds. Edits are applied in range order, with
    ties in array order; an edit that overlaps the previous one starts where that one ends. A null array, edit or
    start is a no-op, a null end is an insertion, and a null replacement is a deletion. Texts without edits are not
    sent to Python, and no shuffle is needed.
    """

    def edit_document(
        text: str, stored_tree: dict | None, row_edits: list[dict] | None
    ) -> tuple | None:
        if not row_edits:
            return None
        tree = _SegmentTree(**stored_tree)
        rewrites = _sort_edits(row_edits, len(text))
        reencoded_chars = tree.edit(text, rewrites, tokenizer.value, leaf_chars)
        return TextView(text).rewritten(rewrites).text, vars(tree), reencoded_chars

    packed_df = pack_row(
        documents, edits=F.col(edits) if isinstance(edits, str) else edits
    )
    text = F.col("row.text")
    stored_tree = F.col("row")[tree_col]
    has_edits = F.size("edits") > 0
    result_schema = f"text string, tree {TOKEN_TREE_SCHEMA}, reencoded bigint"
    edited = map_texts(
        edit_document,
        result_schema,
        F.when(has_edits, text),
        F.when(has_edits, stored_tree),
        "edits",
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("edited.text", text))
        .withField(f"`{tree_col}`", F.coalesce("edited.tree", stored_tree))
        .withField("reencoded_chars", F.coalesce("edited.reencoded", F.lit(0)))
    )
    return (
        packed_df.select("row", edited.alias("edited"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


@dataclass
class _SegmentTree:
    """Sums in heap order: node 1 is the root, node i has children 2i and 2i + 1, and the second half holds the leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> _SegmentTree:
        width = 1 << (len(leaves) - 1).bit_length()
        sums = [
            [0] * width + list(values) + [0] * (width - len(leaves))
            for values in zip(*leaves)
        ]
        for values in sums:
            for node in range(width - 1, 0, -1):
                values[node] = values[2 * node] + values[2 * node + 1]
        return cls(*sums)

    def edit(
        self,
        text: str,
        rewrites: Sequence[Rewrite],
        tokenizer: Tokenizer,
        leaf_chars: int,
    ) -> int:
        """Update the tree for the given rewrites and return the number of characters re-encoded."""
        reencoded_chars, overflow = 0, {}
        for nodes, start, end, region_rewrites in list(self._touched_regions(rewrites)):
            shifted = (
                Rewrite(rewrite.start - start, rewrite.end - start, rewrite.text)
                for rewrite in region_rewrites
            )
            region_text = TextView(text[start:end]).rewritten(shifted).text
            reencoded_chars += len(region_text)
            chars_per_leaf = -(-len(region_text) // len(nodes))
            leaf_size = (
                max(chars_per_leaf, 1)
                if chars_per_leaf <= _MAX_LEAF_GROWTH * leaf_chars
                else leaf_chars
            )
            leaves = [
                (len(leaf), tokenizer.count(leaf))
                for leaf in _split_text(region_text, leaf_size)
            ]
            for node, leaf in zip(nodes, leaves + [(0, 0)] * len(nodes)):
                self._set(node, *leaf)
            if extra_leaves := leaves[len(nodes) :]:
                overflow[nodes[-1]] = extra_leaves
        if overflow:
            self._widen(overflow)
        return reencoded_chars

    def _touched_regions(
        self, rewrites: Iterable[Rewrite]
    ) -> Iterator[tuple[range, int, int, list[Rewrite]]]:
        """Yield leaf ranges covering the rewrites plus one character on each side, which the split points depend on."""
        region = None
        for rewrite in rewrites:
            (first_leaf, start), (last_leaf, last_start) = self._leaf_at(
                rewrite.start - 1
            ), self._leaf_at(rewrite.end)
            region_rewrites = [rewrite]
            if region and first_leaf in region[0]:
                first_leaf = region[0].start
                start = region[1]
                region_rewrites = region[3]
                region_rewrites.append(rewrite)
            elif region:
                yield region
            region = (
                range(first_leaf, last_leaf + 1),
                start,
                last_start + self.chars[last_leaf],
                region_rewrites,
            )
        if region:
            yield region

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a position (clamped to the text) and that leaf's start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _widen(self, overflow: Mapping[int, list[tuple[int, int]]]) -> None:
        """Rebuild the tree with the overflow leaves inserted after their nodes, reusing the stored counts."""
        leaves = []
        for node in range(len(self.chars) // 2, len(self.chars)):
            leaves += [(self.chars[node], self.tokens[node]), *overflow.get(node, ())]
        rebuilt = _SegmentTree.over([leaf for leaf in leaves if leaf[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens


def _split_text(text: str, min_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_REGEX.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _sort_edits(edits: Iterable[dict | None], text_length: int) -> list[Rewrite]:
    valid_edits = [
        (edit["start"], edit["end"] or 0, edit["text"])
        for edit in edits
        if edit and edit["start"] is not None
    ]
    rewrites, last_end = [], 0
    for start, end, text in sorted(
        valid_edits, key=lambda edit: (edit[0], max(edit[:2]))
    ):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        rewrites.append(Rewrite(start, last_end, text or ""))
    return rewrites
