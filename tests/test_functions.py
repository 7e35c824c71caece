"""Tests for column expressions against known examples and Python's string and datetime handling."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions import answers, csv_text, names, notices, text, times
from rollbook.scaling.lookups import create_local_df
from tests.mail_by_hand import extract_course, link_in
from tests.programme import LONG_TEXT
from tests.support import collect_sorted_rows

# Each Hypothesis example is a full column of values, so a few examples give good coverage.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def column_strategy(values: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(values, min_size=20, max_size=40)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, value_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {value_type}"
        )
        return [
            result
            for (result,) in collect_sorted_rows(df.select(function(F.col("value"))))
        ]

    return evaluate


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.title_case,
            {
                "O'NEIL-LAB 2ND école": "O'Neil-Lab 2Nd École",
                " r&d ": " R&D ",
                "": "",
                None: None,
            },
        ),
        (text.folded, {" Ada@X ": "ada@x", "\tA": "\ta"}),
        (text.first_line, {"a\nb": "a", "a\r\nb": "a\r", "a": "a"}),
        (
            text.percent_decoded,
            {"a%20b+c": "a b+c", "100% é": "100% é", "%2525": "%25"},
        ),
        (
            text.parse_percentage,
            {
                "85": 85,
                "07.50": 7.5,
                **dict.fromkeys(["85%", "1.", ".5", "1e2", "5\n", "٥", ""]),
            },
        ),
        (
            names.name_from_file,
            {
                "Group_A_Lab_North.csv": "North",
                "Ethics.csv": "Ethics",
                "a_b.csv.csv": "b.csv",
            },
        ),
        (
            names.session_label,
            {
                "Session - Sept 12": "Sept 12",
                "Session - Session - 1": "Session - 1",
                "Extra": "Extra",
            },
        ),
        (
            names.module_name,
            {"W6 - Story - Team": "Story - Team", "W1 - ": "", "Scratch": None},
        ),
        (
            names.folder_id,
            {
                "d/folders/sales?x=1": "sales",
                "/folders/a/folders/b": "a",
                "/folders//a": None,
                "d": None,
            },
        ),
        (
            times.parse_submitted_at,
            {
                "1/8/2023 9:1:5": datetime(2023, 1, 8, 9, 1, 5),
                "03/12/2023 02:30:00": datetime(2023, 3, 12, 2, 30),
                "2/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                **dict.fromkeys(
                    [
                        "2/29/2023 1:00:00",
                        "13/1/2023 1:00:00",
                        "1/1/2023 24:00:00",
                        "1/1/2023 1:00:60",
                    ]
                ),
                **dict.fromkeys(
                    [
                        "3/4/2023 9:15",
                        "2023-01-01 10:00:00",
                        "1/1/23 1:00:00",
                        "1/1/0000 1:00:00",
                    ]
                ),
                **dict.fromkeys(
                    [
                        " 1/1/2023 1:00:00",
                        "1/1/2023 1:00:00\n",
                        "1/1/2023  1:00:00",
                        "",
                        None,
                    ]
                ),
            },
        ),
    ],
)
def test_expressions_return_expected_values(apply, function, cases):
    assert apply(function, cases) == list(cases.values())


@few_examples
@given(column_strategy(st.text("aZéÉßǆΩж1 '-_.&学🙂", max_size=12)))
def test_title_case_matches_python(apply, values):
    assert apply(text.title_case, values) == [value.lower().title() for value in values]


@few_examples
@given(
    column_strategy(
        st.datetimes(datetime(1000, 1, 1)).map(lambda ts: ts.replace(microsecond=0))
    )
)
def test_timestamp_format_and_parse_round_trip(apply, values):
    formatted = apply(times.format_submitted_at, values, "timestamp_ntz")
    assert formatted == [
        f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M:%S}" for ts in values
    ]
    assert apply(times.parse_submitted_at, formatted) == values


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.format_submitted_at, "3/12/2023 2:39:59"),
        (times.week_start, date(2023, 3, 6)),
        (lambda ts: times.floor_to_interval(ts, 10), datetime(2023, 3, 12, 2, 30)),
        (
            lambda ts: times.seconds_between(
                ts, F.expr("TIMESTAMP_NTZ '2023-03-12 03:39:59'")
            ),
            3_600,
        ),
        (
            lambda ts: ts
            == times.timestamp_ntz_literal(datetime(2023, 3, 12, 2, 39, 59)),
            True,
        ),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(apply, function, expected):
    assert apply(function, [datetime(2023, 3, 12, 2, 39, 59)], "timestamp_ntz") == [
        expected
    ]


def test_answers_are_padded_or_truncated_to_question_count(apply):
    raw_answers = [None, [], ["a", None], ["a", "b", "c"]]
    aligned = apply(
        lambda col: answers.align_answers_to_questions(col, F.lit(2)),
        raw_answers,
        "array<string>",
    )
    assert aligned == [["", ""], ["", ""], ["a", ""], ["a", "b"]]


def test_first_matching_rule_selects_questions_in_tab_order(apply):
    questions = F.lit(
        [
            "How does it feel?",
            "What stood out?",
            "Describe the SITUATION. How does it end?",
        ]
    )
    cases = {
        "SHARE A STORY and Career Management": [0, 2],
        "Deliberate Values": [1],
        "Feedback": None,
    }
    assert apply(
        lambda module: answers.get_reflective_positions(module, questions), cases
    ) == list(cases.values())


@few_examples
@given(
    column_strategy(
        st.lists(
            st.sampled_from(["Click here", "\n( ", "x", "\n", " )\n to download", " "]),
            max_size=9,
        )
    )
)
def test_extract_link_matches_reference_parser(apply, token_lists):
    bodies = [
        f"Click here{''.join(tokens)}\n( y )\n to download" for tokens in token_lists
    ] + ["click here\n( y )"]
    assert apply(notices.extract_link, bodies) == [link_in(body) for body in bodies]


@few_examples
@given(
    column_strategy(
        st.lists(st.sampled_from([" ", "Art", " 2023", "2024", " - ", "-"]), max_size=8)
    )
)
def test_subject_course_matches_reference_parser(apply, token_lists):
    subjects = [
        f"Export ready: Survey Results For {''.join(tokens)} - End"
        for tokens in token_lists
    ]
    assert apply(notices.subject_course, subjects) == [
        extract_course(subject) for subject in subjects
    ]


_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a,"\r\n \\é', max_size=5), min_size=1, max_size=3), max_size=3
)


def _parse_csv(csv_column):
    return F.transform(csv_text.split_records(csv_column), csv_text.split_cells)


@few_examples
@given(
    column_strategy(
        st.tuples(
            _RECORDS_STRATEGY,
            st.sampled_from(["\n", "\r\n", "\n\r\n"]),
            st.booleans(),
            st.booleans(),
        )
    )
)
def test_parses_python_csv_writer_output(apply, files):
    texts = []
    for records, line_end, quote_all, with_bom in files:
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        texts.append(
            "\N{BYTE ORDER MARK}" + buffer.getvalue().removesuffix(line_end)
            if with_bom
            else buffer.getvalue()
        )
    assert apply(_parse_csv, texts) == [records for records, *_ in files]


@few_examples
@given(
    column_strategy(
        st.lists(st.text('a,"\r\n \\é', max_size=5), min_size=1, max_size=4)
    )
)
def test_join_cells_round_trips_through_python_csv_reader(apply, records):
    lines = apply(csv_text.join_cells, records, "array<string>")
    assert list(csv.reader(io.StringIO("\n".join(lines), newline=""))) == records


def test_parses_long_cell_and_unescaped_quote(apply):
    escaped = (LONG_TEXT * 20).replace('"', '""')
    assert apply(_parse_csv, [f'"{escaped}",x\n5" nail,y\nz']) == [
        [[LONG_TEXT * 20, "x"], ['5" nail', "y"], ["z"]]
    ]
