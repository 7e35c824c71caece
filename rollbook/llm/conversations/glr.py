"""Minimum-cost repair of a role sequence using generalised LR (GLR) parsing.

The parser explores every action allowed by the grammar's LR(0) automaton, along with every edit, on a
graph-structured stack: stacks share their common nodes, and a top node has an edge to each node directly below it in
some stack. Of all repairs that reach the same top node over the same parent, only the minimum by ``(cost, audit)``
is kept, since no later input can distinguish them. The work per turn is therefore constant.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"

# The id of the initial stack, and a sentinel for any accepting stack.
BOTTOM, ACCEPTED = 0, -1


class Turn(NamedTuple):
    """A turn's role initial and the extra cost of keeping the turn. A ``surcharge`` of None forces its deletion."""

    initial: str
    surcharge: int | None = 0


class Repair(NamedTuple):
    """An edit script and its cost. ``audit`` has one letter per edit, and ``initials`` one per resulting turn."""

    cost: int = 0
    audit: str = ""
    initials: str = ""

    def then(self, cost: int, edit: str, initial: str = "") -> Repair:
        """Return a copy of this repair with one edit appended."""
        return Repair(self.cost + cost, self.audit + edit, self.initials + initial)


@dataclass(frozen=True)
class Grammar:
    """A grammar of valid role initial sequences, with the edit costs for repairs. ``insert_cost`` must be positive.

    Each rule pairs an uppercase nonterminal with its expansion, and the first rule defines the start symbol. Edits
    assign a turn one of the ``roles``, whose initials must be unique. Rules may be ambiguous. Nested rules are limited
    to a stack depth of ``max_depth``; repetition by left recursion is unbounded.
    """

    rules: tuple[tuple[str, str], ...] = (
        ("C", ""),
        ("C", "D"),
        ("C", "sD"),
        ("D", "E"),
        ("D", "DE"),
        ("E", "ua"),
    )
    roles: tuple[str, ...] = ("user", "assistant")
    rerole_cost: int = 1
    delete_cost: int = 2
    insert_cost: int = 5
    max_depth: int = 8

    def repair(self, turns: Iterable[Turn]) -> Repair | None:
        """Return the minimum-cost repair of a whole conversation, or None if the grammar allows no repair."""
        return self.repairs(turns, BOTTOM, to_end=True).get(ACCEPTED)

    def repairs(
        self, turns: Iterable[Turn], start: int, to_end: bool
    ) -> dict[int, Repair]:
        """Return the minimum-cost repair of ``turns`` for each stack reachable from ``start``, one of ``stacks``.

        Each repair ends with the last turn's edit, unless ``to_end`` is set, in which case it extends to ``ACCEPTED``.
        """
        graph, frontier = self._graph, {start: Repair()}
        for turn in turns:
            next_frontier: dict[int, Repair] = {}
            for node, repair in self._moves(self._closure(frontier), turn):
                next_frontier[node] = min(repair, next_frontier.get(node, repair))
            frontier = next_frontier
        if not to_end:
            return frontier
        accepted_repairs = [
            repair
            for node, repair in self._closure(frontier).items()
            if graph.accepts(node)
        ]
        return {ACCEPTED: min(accepted_repairs)} if accepted_repairs else {}

    @property
    def stacks(self) -> list[int]:
        """The ids of the stacks that can occur between two turns. Ids are deterministic across processes."""
        return list(filter(self._graph.is_resting, range(len(self._graph.nodes))))

    @cached_property
    def _graph(self) -> _GraphStructuredStack:
        return _GraphStructuredStack(self.rules, self.max_depth)

    def _moves(
        self, frontier: dict[int, Repair], turn: Turn
    ) -> Iterator[tuple[int, Repair]]:
        """Yield every way to consume a turn. Deletions skip reduced stacks, which derive from the unreduced ones."""
        for node, repair in frontier.items():
            if self._graph.is_resting(node):
                yield node, repair.then(self.delete_cost, DELETE)
            if turn.surcharge is not None:
                edits = {role[0]: (self.rerole_cost, REROLE) for role in self.roles} | {
                    turn.initial: (0, KEEP)
                }
                for initial, shifted in self._graph.shifts(node):
                    if initial in edits:
                        cost, edit = edits[initial]
                        yield shifted, repair.then(cost + turn.surcharge, edit, initial)

    def _closure(self, frontier: dict[int, Repair]) -> dict[int, Repair]:
        """Expand the frontier with all stacks reachable by reductions and insertions, using Dijkstra's algorithm."""
        heap = sorted((repair, node) for node, repair in frontier.items())
        settled = {}
        insertable = {role[0] for role in self.roles}
        while heap:
            repair, node = heapq.heappop(heap)
            if node not in settled:
                settled[node] = repair
                for reduced in self._graph.reductions(node):
                    heapq.heappush(heap, (repair, reduced))
                for initial, shifted in self._graph.shifts(node):
                    if initial in insertable:
                        heapq.heappush(
                            heap,
                            (repair.then(self.insert_cost, INSERT, initial), shifted),
                        )
        return settled


class _LRItem(NamedTuple):
    head: str
    body: str
    done: int


class _StackNode(NamedTuple):
    state: int
    below: int | None
    depth: int
    symbol: str


class _GraphStructuredStack:
    """A grammar's LR(0) automaton and the shared nodes of its stacks. A stack is identified by its top node's id."""

    def __init__(self, rules: Sequence[tuple[str, str]], max_depth: int):
        self._rules, self._max_depth = rules, max_depth
        self._states = [self._completed({_LRItem("", rules[0][0], 0)})]
        self._goto = []
        for items in self._states:
            kernels = defaultdict(set)
            for item in items:
                if item.done < len(item.body):
                    kernels[item.body[item.done]].add(item._replace(done=item.done + 1))
            self._goto.append(
                {symbol: self._state_of(kernels[symbol]) for symbol in sorted(kernels)}
            )
        self._finished = [
            sorted(item for item in items if item.done == len(item.body))
            for items in self._states
        ]

        # Traverse the whole graph once to assign node ids, so that stack ids are consistent across tasks.
        self.nodes = [_StackNode(0, None, 0, "")]
        self._numbers: dict[tuple[int, str], int] = {}
        for node, _ in enumerate(self.nodes):
            self.shifts(node)
            self.reductions(node)

    def shifts(self, node: int) -> list[tuple[str, int]]:
        """Return each role initial that can be shifted next, paired with the resulting stack."""
        initials = (
            symbol
            for symbol in self._goto[self.nodes[node].state]
            if not symbol.isupper()
        )
        return [
            (initial, shifted)
            for initial in initials
            for shifted in self._pushed(node, initial)
        ]

    def reductions(self, node: int) -> list[int]:
        """Return the stacks produced by reducing each completed rule at the top of this stack."""
        reduced = []
        for head, body, _ in self._finished[self.nodes[node].state]:
            ancestor = node
            for _ in body:
                ancestor = self.nodes[ancestor].below
            reduced += self._pushed(ancestor, head) if head else []
        return reduced

    def accepts(self, node: int) -> bool:
        """Return whether the stack is accepting, meaning it holds exactly one complete conversation."""
        return any(not item.head for item in self._finished[self.nodes[node].state])

    def is_resting(self, node: int) -> bool:
        """Return whether the stack is the initial stack or the direct result of a shift."""
        return not self.nodes[node].symbol.isupper()

    def _pushed(self, parent: int, symbol: str) -> list[int]:
        state, _, depth, _ = self.nodes[parent]
        if depth == self._max_depth:
            return []
        if (parent, symbol) not in self._numbers:
            self._numbers[parent, symbol] = len(self.nodes)
            self.nodes.append(
                _StackNode(self._goto[state][symbol], parent, depth + 1, symbol)
            )
        return [self._numbers[parent, symbol]]

    def _state_of(self, kernel: set[_LRItem]) -> int:
        if (items := self._completed(kernel)) not in self._states:
            self._states.append(items)
        return self._states.index(items)

    def _completed(self, items: set[_LRItem]) -> set[_LRItem]:
        next_symbols = {item.body[item.done : item.done + 1] for item in items}
        new_items = {
            _LRItem(head, body, 0) for head, body in self._rules if head in next_symbols
        } - items
        return self._completed(items | new_items) if new_items else items
