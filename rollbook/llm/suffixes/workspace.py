"""Task-local arrays and priority queues that spill to disk when they exceed a memory limit.

Spill files are anonymous, so they are cleaned up however the task ends, and a retried task starts from scratch.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from rollbook.llm.arrays import stable_argsort

# Approximate memory per element, summed over all arrays that are live during one step of the sort.
_WORKING_BYTES = 256


@dataclass(frozen=True)
class Workspace:
    """A mounted spill ``folder`` and a memory limit per array or queue. Without a folder, nothing is spilled."""

    folder: str | None
    memory_bytes: int

    @property
    def block(self) -> int:
        """The number of elements processed at a time."""
        return max(self.memory_bytes // _WORKING_BYTES, 1)

    def blocks(self, length: int) -> Iterator[slice]:
        """Return the slices that split an array of the given length into blocks."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def file(self) -> BinaryIO:
        """Open an anonymous temporary file, or an in-memory buffer if there is no folder."""
        if self.folder is None:
            return io.BytesIO()
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def fits(self, num_bytes: int) -> bool:
        """Return whether ``num_bytes`` can be held in memory without spilling."""
        return self.folder is None or num_bytes <= self.memory_bytes

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array for random-access writes, memory-mapped if it exceeds the limit."""
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillableArray:
    """An append-only array that can spill to disk and is read only after all writes are finished."""

    def __init__(self, space: Workspace, dtype: DTypeLike):
        self._space, self._dtype = space, np.dtype(dtype)
        self._held, self._file = bytearray(), None
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        """Append values, flattening two-dimensional input in row-major order."""
        self.length += values.size
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if not self._space.fits(self.length * self._dtype.itemsize):
            self._file = self._file or self._space.file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        """Return all values, memory-mapped if they were spilled to disk."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            return np.asarray(np.memmap(file, self._dtype, "r"))


class QueueBatch(NamedTuple):
    """A batch of the smallest tuples in a queue. No tuple with a priority below ``clear_below`` remains queued."""

    tuples: np.ndarray
    clear_below: int


class DiskPriorityQueue:
    """A monotone priority queue: pushed priorities must not be below the last one popped. Ties pop in FIFO order.

    Tuples are the columns of an array whose first row is the priority. Priorities are range-partitioned into lanes at
    ``bounds``. Each lane is a sequence of runs, on disk or in memory, so a tuple is written and read at most once.
    A lane is sorted when it is drained and must fit in memory at that point, unless it covers a single priority.
    """

    def __init__(self, bounds: np.ndarray, space: Workspace):
        self._bounds, self._space = bounds, space
        self._written: list[deque[tuple[int, tuple[int, int], np.dtype]]] = [
            deque() for _ in bounds[1:]
        ]
        self._held: list[deque[np.ndarray]] = [deque() for _ in bounds[1:]]
        self._held_bytes, self._file = 0, None

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by priority."""
        lane_offsets = np.searchsorted(tuples[0], self._bounds.astype(tuples.dtype))
        for lane in np.flatnonzero(np.diff(lane_offsets)).tolist():
            self._held[lane].append(
                tuples[:, lane_offsets[lane] : lane_offsets[lane + 1]].copy()
            )
        self._held_bytes += tuples.nbytes
        if not self._space.fits(self._held_bytes):
            self._write_out()

    def drain(self) -> Iterator[QueueBatch]:
        """Yield all tuples in priority order, including those pushed during iteration."""
        for lane, (low, high) in enumerate(
            zip(self._bounds.tolist(), self._bounds[1:].tolist())
        ):
            while self._has_runs(lane):
                runs, count = [], 0
                while self._has_runs(lane) and (
                    high - low > 1 or count < self._space.block
                ):
                    runs.append(self._next_run(lane))
                    count += runs[-1].shape[1]
                tuples = np.concatenate(runs, axis=1)
                if high - low > 1:
                    tuples = tuples.take(stable_argsort(tuples[0] - low), axis=1)
                yield QueueBatch(tuples, low if self._has_runs(lane) else high)
        if self._file:
            self._file.close()

    def _has_runs(self, lane: int) -> bool:
        return bool(self._written[lane] or self._held[lane])

    def _next_run(self, lane: int) -> np.ndarray:
        if not self._written[lane]:
            self._held_bytes -= self._held[lane][0].nbytes
            return self._held[lane].popleft()
        offset, shape, dtype = self._written[lane].popleft()
        self._file.seek(offset)
        self._file.readinto(run := np.empty(shape, dtype))
        return run

    def _write_out(self) -> None:
        self._file = self._file or self._space.file()
        self._file.seek(0, os.SEEK_END)
        for buffered_runs, spilled_runs in zip(self._held, self._written):
            if buffered_runs:
                tuples = np.concatenate(buffered_runs, axis=1)
                for block in self._space.blocks(tuples.shape[1]):
                    spilled_runs.append(
                        (self._file.tell(), tuples[:, block].shape, tuples.dtype)
                    )
                    self._file.write(tuples[:, block].tobytes())
                buffered_runs.clear()
        self._held_bytes = 0
