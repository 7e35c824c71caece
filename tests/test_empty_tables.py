"""Tests that empty input tables produce empty results without errors."""

from __future__ import annotations

import pytest

from rollbook.jobs import JOBS
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def test_scorecard_returns_grand_total_row_for_empty_input(spark, empty):
    assert collect_sorted_rows(JOBS["group_scorecard"](spark, empty)) == [
        ("all", "", "", 0, 0, 0, None, None, None)
    ]
