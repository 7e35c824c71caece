"""Plain SQL statements of what the jobs return.

Beside each package's code, ``sql/{job}.sql`` states a job's result in DuckDB's dialect, in the most direct
way and with no thought for scale. The tests compare the two. A statement may build on others, which its
``-- uses:`` line names.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Whether SQL states this job's result. Jobs that estimate or learn have no statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """One self-contained statement, with those that it builds on as common table expressions."""
    steps: dict[str, str] = {}

    def add(step: str) -> None:
        text = _SQL_FILES[step].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add(used.strip())
        steps.setdefault(step, text)

    add(name)
    expressions = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {expressions}\nSELECT * FROM {name}"
