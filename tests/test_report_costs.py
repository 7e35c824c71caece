"""Tests for the scan and shuffle costs that determine how a reporting run scales to large programmes."""

from __future__ import annotations

import pytest

from rollbook import Records
from rollbook.operators.report import heavy_learners, filter_skew_candidates
from rollbook.operators.routing import route_to_partners
from tests.support import assert_same_rows, collect_sorted_rows, save


@pytest.mark.parametrize("max_task_rows", [12, 100])
def test_skew_candidate_filter_retains_all_skewed_learners(
    spark, sample, max_task_rows
):
    records = Records.open(spark, sample)
    candidates_df = filter_skew_candidates(records.submissions, max_task_rows)
    expected = collect_sorted_rows(
        heavy_learners(records.submissions, records.rules, max_task_rows)
    )
    assert expected and candidates_df.count() < records.submissions.count()
    assert_same_rows(
        heavy_learners(candidates_df, records.rules, max_task_rows), expected
    )
