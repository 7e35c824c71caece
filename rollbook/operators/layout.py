"""Column layout of each course's wide report, and the mapping from nested report rows to those columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from rollbook.functions.text import contains_any
from rollbook.operators.attendance import ATTENDANCE_PREFIX, ATTENDED_MARKER
from rollbook.operators.columns import (
    array_to_columns,
    make_unique_name,
    to_column_names,
)
from rollbook.operators.further import further_cell
from rollbook.operators.surveys import with_combined_positions
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.tables import PROGRESS_HEADINGS

ELIGIBILITY_HEADING = "Extended Survey Eligibility"
CREDENTIAL_FIELDS = {"Credential Status": "credential_status", "Notes": "notes"}

# Maps the headings that don't depend on a course's tabs to their fields in the nested report.
FIXED_FIELDS = {
    **{heading: name for name, heading in PROGRESS_HEADINGS.items()},
    **CREDENTIAL_FIELDS,
    "Group": "group_name",
    "Attendance Count": "attendance_count",
    ELIGIBILITY_HEADING: "eligibility",
}

_NUMERIC_TYPES = {"Attendance Count": LongType(), "% Completed": DoubleType()}


def leading_headings(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the headings that appear first in the report, in display order."""
    return [
        "First Name",
        "Last Name",
        "Email",
        "Credential Status",
        "Notes",
        "Last Sign In",
        f"{rules.request_module}_Submitted At",
        "Group",
        "Company",
        "Attendance Count",
        "% Completed",
    ]


def report_fields(extra_headings: Sequence[str] = ()) -> list[str]:
    """Return the report headings for ``FIXED_FIELDS``, followed by an export's extra headings.

    On a collision with a credential heading such as ``Notes``, the export keeps its heading and the credential
    sheet's becomes ``Notes_y``. In any other collision, the export's heading gets the suffix.
    """
    used_names = [*FIXED_FIELDS, *extra_headings]
    credential_collisions = CREDENTIAL_FIELDS.keys() & extra_headings
    return [
        *(
            (
                make_unique_name(heading, used_names)
                if heading in credential_collisions
                else heading
            )
            for heading in FIXED_FIELDS
        ),
        *(
            (
                make_unique_name(heading, used_names)
                if heading in FIXED_FIELDS.keys() - credential_collisions
                else heading
            )
            for heading in extra_headings
        ),
    ]


def is_heading_visible(extra_heading: str, rules: Rules = DEFAULT_RULES) -> bool:
    """Return whether an extra heading appears in reports.

    ``Group`` is reserved for the roster name, and headings that contain a hidden word are excluded.
    """
    return extra_heading != "Group" and not any(
        word in extra_heading for word in rules.hidden_column_words
    )


def prefix_columns(modules: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Collect each course's ``{module}_{heading}`` columns into a ``module_columns`` array, in workbook order.

    ``positions`` holds the indexes of the submission cells that populate a column: 0 is a blank, 1 is the
    submission time, and the answers follow. The concatenated answers column has heading number 0.
    """
    return (
        with_combined_positions(modules, rules)
        .selectExpr(
            "*",
            "posexplode(array_prepend(headings, 'concat_answers')) AS (heading_no, heading)",
        )
        .where(
            "heading <> 'email' AND (heading_no > 0 OR combined_positions IS NOT NULL)"
        )
        .selectExpr(
            "*",
            "module_name || '_' || heading AS name",
            """CASE WHEN heading_no = 0 AND size(combined_positions) > 0
                        THEN transform(combined_positions, at -> at + 2)
                    WHEN heading_no BETWEEN 1 AND size(questions) THEN array(heading_no + 1)
                    WHEN heading = 'Submitted At' THEN array(1) ELSE array(0) END AS positions""",
        )
        .selectExpr(
            "course",
            "struct(tab_no, tab_id, heading_no, module_name, heading, name, positions) AS entry",
        )
        .groupBy("course")
        .agg(F.expr("sort_array(collect_list(entry)) AS module_columns"))
    )


def drop_columns_matching(names: Column, words: Sequence[str]) -> Column:
    """Filter an array of column names, removing those that contain any of ``words``."""
    return F.filter(names, lambda name: ~contains_any(name, words))


def order_columns(
    course_sessions: DataFrame, modules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``headings`` and ``module_columns`` to a DataFrame of each course's attended ``sessions`` and ``fields``.

    The leading columns come first, then each concatenated answers column with its consent-to-quote column,
    then the course rating, and then everything else. Duplicate names keep only their first occurrence.
    """
    module_columns = F.col("module_columns")

    def find_first_visible_name(predicate: Callable[[Column], Column]) -> Column:
        return F.get(
            drop_columns_matching(
                F.filter(module_columns, predicate)["name"], rules.hidden_column_words
            ),
            0,
        )

    def pair_with_consent(concat_column: Column) -> Column:
        consent_name = find_first_visible_name(
            lambda candidate: (candidate["module_name"] == concat_column["module_name"])
            & candidate["heading"].startswith(rules.consent_heading_prefix)
        )
        return F.array(concat_column["name"], consent_name)

    rating_prefix = f"{rules.feedback_module}_{rules.rating_heading_prefix}"
    ordered_names = F.concat(
        F.array_intersect(
            F.lit(leading_headings(rules)),
            F.concat(F.lit(list(FIXED_FIELDS)), module_columns["name"]),
        ),
        F.flatten(
            F.transform(
                F.expr("filter(module_columns, entry -> entry.heading_no = 0)"),
                pair_with_consent,
            )
        ),
        F.array(
            find_first_visible_name(
                lambda column: column["name"].startswith(rating_prefix)
            )
        ),
        F.array_prepend(
            F.array_except("fields", F.lit(list(FIXED_FIELDS))), "Started At"
        ),
        F.expr(f"transform(sessions, label -> '{ATTENDANCE_PREFIX}' || label)"),
        module_columns["name"],
        F.array(
            F.when(~F.col("course").contains(rules.exempt_term), ELIGIBILITY_HEADING)
        ),
    )
    headings = F.array_distinct(
        drop_columns_matching(F.array_compact(ordered_names), rules.hidden_column_words)
    )
    # Both sides were just grouped by course, so a sort-merge join needs no extra shuffle.
    return (
        course_sessions.join(
            prefix_columns(modules, rules).hint("merge"), "course", "left"
        )
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("sessions", "module_columns")
            }
        )
        .withColumn("headings", headings)
    )


def locate_cells(ordered_columns: DataFrame) -> DataFrame:
    """Replace ``module_columns`` with ``places``, which maps each heading to its source cells in a nested row.

    A row is treated as a list of parts: its fields, its attendance markers for the course's ``sessions``, and its
    submission for each of the course's ``tabs``. Each source cell is addressed by a ``(part, position)`` index pair.
    """
    return (
        ordered_columns.withColumn("tabs", F.array_distinct("module_columns.tab_id"))
        .selectExpr(
            "*",
            f"transform(sessions, label -> '{ATTENDANCE_PREFIX}' || label) AS session_headings",
        )
        .selectExpr(
            "course",
            "headings",
            "further_headings",
            "sessions",
            "tabs",
            """CAST(transform(headings, heading -> CASE
                WHEN array_contains(fields, heading) THEN array((0L, array_position(fields, heading) - 1))
                WHEN array_contains(session_headings, heading)
                    THEN array((1L, array_position(session_headings, heading) - 1))
                ELSE flatten(transform(
                    filter(module_columns, entry -> entry.name = heading),
                    entry -> transform(entry.positions, at -> (array_position(tabs, entry.tab_id) + 1, at + 0L))
                ))
            END) AS array<array<struct<part: int, position: int>>>) AS places""",
        )
    )


def fill_cells(df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``cells``, an array with the nested row's string value for each of its course's headings.

    A cell with multiple sources (concatenated answers, or a column shared by several tabs) joins their non-null
    values with spaces.
    """
    fixed_fields_sql = ", ".join(f"string({field})" for field in FIXED_FIELDS.values())
    value_sql = "parts[place.part][place.position]"
    return (
        df.join(
            layouts.selectExpr(
                "course", "further_headings", "sessions AS labels", "tabs", "places"
            ),
            "course",
        )
        .withColumn(
            "further",
            F.transform("further_headings", lambda heading: further_cell(heading)),
        )
        .selectExpr(
            "* EXCEPT (further_headings, further, labels, tabs)",
            f"""concat(
                array(array({fixed_fields_sql}) || further),
                array(transform(labels, label -> if(array_contains(sessions, label), '{ATTENDED_MARKER}', NULL))),
                transform(tabs, tab -> submissions[tab])
            ) AS parts""",
        )
        .selectExpr(
            "* EXCEPT (parts, places)",
            f"""transform(places, cell -> CASE
                WHEN size(cell) = 1 THEN parts[cell[0].part][cell[0].position]
                WHEN exists(cell, place -> {value_sql} IS NOT NULL) THEN array_join(transform(cell, place -> {value_sql}), ' ')
            END) AS cells""",
        )
    )


def column_types(headings: Sequence[str], *reserved_names: str) -> dict[str, DataType]:
    """Return the column name and data type for each heading, avoiding collisions with ``reserved_names``."""
    column_names = to_column_names([*reserved_names, *headings])[len(reserved_names) :]
    return {
        name: _NUMERIC_TYPES.get(heading, StringType())
        for name, heading in zip(column_names, headings)
    }


def expand_cells(
    df: DataFrame, headings: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, followed by ``cells`` expanded into one column per heading."""
    return df.select(
        *passthrough_columns,
        array_to_columns("cells", column_types(headings, *passthrough_columns)),
    )
