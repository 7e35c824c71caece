"""Rewritten text views that map character offsets back to the source text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Rewrite(NamedTuple):
    """A replacement of the range ``[start, end)`` with ``text``.

    With ``unit = (m, n)``, every m new characters map to n original ones. Otherwise each maps to the whole range.
    """

    start: int
    end: int
    text: str
    unit: tuple[int, int] | None = None


@dataclass(frozen=True)
class TextView:
    """A source text, or the result of rewriting parts of another view."""

    text: str
    parent: TextView | None = None
    rewrites: Sequence[Rewrite] = ()
    new_starts: Sequence[int] = ()

    def rewritten(self, rewrites: Iterable[Rewrite]) -> TextView:
        """Apply sorted, non-overlapping rewrites. Return this same view if there are none."""
        if not (rewrites := list(rewrites)):
            return self
        parts, new_starts, cursor, length = [], [], 0, 0
        for rewrite in rewrites:
            parts += self.text[cursor : rewrite.start], rewrite.text
            new_starts.append(length + rewrite.start - cursor)
            cursor = rewrite.end
            length = new_starts[-1] + len(rewrite.text)
        return TextView("".join(parts) + self.text[cursor:], self, rewrites, new_starts)

    def excerpt(self, rewrite: Rewrite) -> TextView:
        """Return a child view containing only the replacement text of one rewrite."""
        return TextView(rewrite.text, self, [rewrite], [0])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range of this view back to its range in the source text."""
        view = self
        while view.parent is not None:
            start = view._origin(start)[0]
            end = view._origin(end - 1)[1]
            view = view.parent
        return start, end

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.new_starts, position) - 1
        if index < 0:
            return position, position + 1
        rewrite = self.rewrites[index]
        offset = position - self.new_starts[index]
        if (offset_past_end := offset - len(rewrite.text)) >= 0:
            return rewrite.end + offset_past_end, rewrite.end + offset_past_end + 1
        if rewrite.unit is None:
            return rewrite.start, rewrite.end
        new_width, old_width = rewrite.unit
        start = rewrite.start + offset // new_width * old_width
        return start, min(start + old_width, rewrite.end)
