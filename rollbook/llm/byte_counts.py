"""Counting words, capitals, symbols and code points in one finite-state pass over a text's UTF-8 bytes.

The transducer is a single transition table that maps a state and a byte to the next state and the emitted events.
Its state depends only on the last few bytes, so long inputs are split into lanes that overlap by that many bytes and
advance in lockstep. The resulting word spans are deduplicated in a hash table that verifies every hit byte for byte.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    get_binary_buffers,
    sliding_uint64_view,
    mixed,
    concat_ranges,
    run_start_mask,
)
from rollbook.llm.columns import text_or_empty

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)

_ASCII_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = range(0x80, 0xC0)
# The well-formed multi-byte UTF-8 sequences, from table 3-7 of the Unicode standard.
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), _CONTINUATION_BYTES),
    (range(0xE1, 0xED), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), _CONTINUATION_BYTES),
    (range(0xEE, 0xF0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF1, 0xF4), _CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
)
_LOOKBACK_BYTES = 3
_LANE_BYTES = 64
_BYTE_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)


class ByteEvent(IntFlag):
    """Flags for the text elements that start at a byte."""

    CODE_POINT = auto()
    WORD = auto()
    GAP = auto()
    CAPITAL = auto()
    SYMBOL = auto()


@dataclass(frozen=True)
class ByteCountTransducer:
    """Computes text counts in batches of about ``step_bytes``. ``symbols`` and word-delimiting whitespace are ASCII."""

    symbols: str = "#$%&*|"
    step_bytes: int = 2**18

    def counts(self, text: Column | str = "text") -> Column:
        """Return a struct with the ``COUNT_COLUMNS`` fields, all 0 for null text.

        Words are compared exactly. A malformed UTF-8 sequence counts as one code point, like a decoder's replacement
        character. Memory use scales with the longest text.
        """

        def count_batch(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(self.count_joined(*get_binary_buffers(texts))), COUNT_COLUMNS
            )

        padded_bytes = F.concat(text_or_empty(text), F.lit(" ")).cast("binary")
        return F.arrow_udf(
            count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        )(padded_bytes)

    def count_joined(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per ``COUNT_COLUMNS`` entry for concatenated texts, each with a trailing space appended."""
        counts = np.zeros((len(COUNT_COLUMNS), len(offsets) - 1), np.int64)
        batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // self.step_bytes))
        for first, last in pairwise([*batch_starts, len(offsets) - 1]):
            batch_data, batch_offsets = (
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            events = self.events(batch_data)
            starts, ends = (
                np.flatnonzero(events & (ByteEvent.WORD | ByteEvent.GAP).value != 0)
                .reshape(-1, 2)
                .T
            )
            n_words = np.diff(np.searchsorted(starts, batch_offsets))
            text_ids = np.repeat(np.arange(last - first), n_words)
            n_distinct = np.bincount(
                text_ids[
                    find_distinct_words(batch_data, starts, ends - starts, text_ids)
                ],
                minlength=last - first,
            )
            n_code_points, n_capitals, n_symbols = (
                np.add.reduceat(
                    (events & event.value != 0).view(np.uint8),
                    batch_offsets[:-1],
                    dtype=np.uint32,
                )
                for event in (ByteEvent.CODE_POINT, ByteEvent.CAPITAL, ByteEvent.SYMBOL)
            )
            counts[:, first:last] = (
                n_words,
                n_distinct,
                n_code_points - 1,
                n_capitals,
                n_symbols,
            )
        return counts

    def events(self, data: np.ndarray) -> np.ndarray:
        """Return the ``ByteEvent`` flags for each byte."""
        padded = np.pad(data, (_LOOKBACK_BYTES, _LANE_BYTES), constant_values=ord(" "))
        lanes = sliding_window_view(padded, _LOOKBACK_BYTES + _LANE_BYTES)[
            ::_LANE_BYTES
        ]
        transitions = np.zeros((lanes.shape[1] + 1, len(lanes)), np.uint16)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            self._table.take(
                transitions[step] & 0xFF00 | column,
                out=transitions[step + 1],
                mode="clip",
            )
        return (
            transitions[1 + _LOOKBACK_BYTES :].astype(np.uint8).T.ravel()[: len(data)]
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """The transition table, which maps ``256 * state + byte`` to ``256 * next state + events``.

        A state records whether the scan is inside a word and which bytes would complete the current character.
        """
        suffixes = dict.fromkeys(
            seq[consumed:]
            for seq in _UTF8_SEQUENCES
            for consumed in range(1, len(seq) + 1)
        )
        states = [(False, ()), *((True, expected) for expected in suffixes)]
        byte_classes = {
            ByteEvent.CAPITAL: string.ascii_uppercase.encode(),
            ByteEvent.SYMBOL: self.symbols.encode("ascii"),
        }
        transitions = []
        for (in_word, expected), byte in product(states, range(256)):
            if expected and byte in expected[0]:
                next_state, events = (True, expected[1:]), 0
            else:
                next_state = byte not in _ASCII_WHITESPACE, next(
                    (seq[1:] for seq in _UTF8_SEQUENCES if byte in seq[0]), ()
                )
                events = ByteEvent.CODE_POINT + sum(
                    event for event, members in byte_classes.items() if byte in members
                )
                if next_state[0] != in_word:
                    events += ByteEvent.GAP if in_word else ByteEvent.WORD
            transitions.append(256 * states.index(next_state) + events)
        return np.array(transitions, np.uint16)


def find_distinct_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Return one span index per distinct word in each text, using an open-addressing hash table.

    ``owners`` holds the text id of each span. All spans probe at once. Each empty slot is claimed by one span, and
    the others are compared with their slot's occupant by text id, length and bytes. Mismatches probe their next slot.
    """
    uint64_view = sliding_uint64_view(data)
    chunk_counts = (lengths + 7) // 8
    chunk_starts = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = 8 * concat_ranges(0, chunk_counts)
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + byte_offsets]
        & _BYTE_MASKS[np.minimum(np.repeat(lengths, chunk_counts) - byte_offsets, 8)]
    )
    tags = owners << 32 | lengths
    prefix_sums = np.cumsum(mixed(chunks + byte_offsets.view(np.uint64)))[
        chunk_starts + chunk_counts - 1
    ]
    hashes = mixed(np.diff(prefix_sums, prepend=np.uint64(0)) + tags.view(np.uint64))

    table_bits = (4 * len(starts)).bit_length() or 1
    table = np.full(2**table_bits, -1, np.int32)
    pending = np.arange(len(starts))
    slots = (hashes >> np.uint64(64 - table_bits)).view(np.int64)
    stride = 1
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        occupants = table[slots]
        is_mismatch = tags[pending] != tags[occupants]
        candidates = np.flatnonzero(~is_mismatch & (pending != occupants))
        n_chunks = chunk_counts[pending[candidates]]
        candidate_idx = concat_ranges(chunk_starts[pending[candidates]], n_chunks)
        occupant_idx = candidate_idx + np.repeat(
            chunk_starts[occupants[candidates]] - chunk_starts[pending[candidates]],
            n_chunks,
        )
        is_mismatch[
            np.repeat(candidates, n_chunks)[
                chunks[candidate_idx] != chunks[occupant_idx]
            ]
        ] = True
        pending = pending[is_mismatch]
        slots = (slots[is_mismatch] + stride) % len(table)
        stride = stride + 1
    return table[table >= 0]
