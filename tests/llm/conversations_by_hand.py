"""Reference implementation of conversation repair, using backward dynamic programming instead of a parser."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

# Allowed successors of each role initial; "" is the start state and "." marks the end.
ROLE_TRANSITIONS = {"": "su.", "s": "u", "u": "a", "a": "u."}
ROLES = {"u": "user", "a": "assistant"}


def get_turn_violations(rows: list[tuple]) -> list[str | None]:
    """Return the first violation of each ``(turn, role, text)`` row, or None if it has none."""
    violations, seen = [], set()
    for _, role, text in rows:
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not non_space_chars,
            "duplicate": (role, text) in seen,
            "truncated": non_space_chars and non_space_chars[-1] not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def compute_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum cost, its audit string and the repaired ``(role, text, edit, turn)`` rows.

    Ties on cost are broken by the lexicographically smallest audit string.
    """

    def prepend_edit(cost: int, edit: str, turns: tuple, suffix: tuple) -> tuple:
        return cost + suffix[0], edit + suffix[1], turns + suffix[2]

    def select_best_with_insertions(
        candidates: dict[str, list[tuple]],
    ) -> dict[str, tuple]:
        for _ in range(3):
            for state, successors in ROLE_TRANSITIONS.items():
                candidates[state] += [
                    prepend_edit(
                        5,
                        "I",
                        ((ROLES[next_state], "", "I", None),),
                        min(candidates[next_state], key=lambda repair: repair[:2]),
                    )
                    for next_state in ROLES
                    if next_state in successors and candidates[next_state]
                ]
        return {
            state: min(repairs, key=lambda repair: repair[:2])
            for state, repairs in candidates.items()
        }

    best = select_best_with_insertions(
        {
            state: [(0, "", ())] * ("." in successors)
            for state, successors in ROLE_TRANSITIONS.items()
        }
    )
    for (turn, role, text), violation in reversed(
        list(zip(rows, get_turn_violations(rows)))
    ):
        candidates = {
            state: [prepend_edit(2, "D", (), best[state])] for state in ROLE_TRANSITIONS
        }
        for state, successors in (
            ROLE_TRANSITIONS.items() if violation in (None, "truncated") else ()
        ):
            for cost, edit, new_role in [
                (0, "K", role),
                *((1, "R", other_role) for other_role in ROLES.values()),
            ]:
                if new_role[:1] in set(successors) - {"."}:
                    candidates[state].append(
                        prepend_edit(
                            cost + 5 * bool(violation),
                            edit,
                            ((new_role, text, edit, turn),),
                            best[new_role[0]],
                        )
                    )
        best = select_best_with_insertions(candidates)
    return best[""]


def sort_turns(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows by turn (nulls first), then by role and text."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def summarize_conversation(rows: list[tuple]) -> tuple:
    """Summarize sorted rows: counts of missing turns, violations and invalid transitions, then cost, audit and digest."""
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    violations = get_turn_violations(rows)
    cost, audit, turns = compute_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text, _, _ in turns).encode()
        ).hexdigest(),
    )
