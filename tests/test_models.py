"""Tests for model accuracy on the held-out term, data leakage, and scoring from a saved model."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook import Tables
from rollbook.models import LATEST_TERM
from rollbook.models.outcomes import completion_forecast, credential_prediction
from rollbook.models.segments import ENGAGEMENT_METRICS, engagement_segments
from rollbook.models.texts import reflection_themes, story_kind_prediction
from tests.programme import DEMO_COURSE, make_roster_rows, make_submission_row
from tests.support import (
    assert_same_rows,
    run_sql,
    run_reference_sql,
    load_tables_with_overrides,
)


@pytest.fixture(scope="module")
def learners(sample) -> pd.DataFrame:
    engagement = run_reference_sql(sample, "learner_engagement").to_pandas()
    return engagement.assign(is_new=engagement.course.str.contains(LATEST_TERM))


@pytest.fixture(scope="module")
def other_ending(spark, sample) -> Tables:
    """Return the sample tables with the latest term's data altered after its first weeks, to detect leakage."""
    tables = Tables(spark, str(sample))
    latest_config_df = tables["course_config"].where(
        F.col("course_name").contains(LATEST_TERM)
    )
    early_filter = "NOT coalesce(submitted_at, '') RLIKE '^1[12]/[0-9]+/2023 '"
    return tables.using(
        credential_rows=tables["credential_rows"].join(
            latest_config_df, F.expr("sheet_url = credential_url"), "left_anti"
        ),
        progress_rows=tables["progress_rows"].withColumn(
            "pct_completed", F.expr("if(saved_at > '2023-11-01', '1', pct_completed)")
        ),
        checkins=tables["checkins"].where(early_filter),
        survey_rows=tables["survey_rows"].where(early_filter).repartition(5),
    )


def test_credential_prediction_is_accurate_without_leakage(
    spark, sample, learners, other_ending, tmp_path
):
    predictions = credential_prediction(spark, sample, tmp_path).toArrow()
    scored = predictions.to_pandas().merge(learners, validate="1:1")
    assert (
        len(scored) == learners.is_new.sum() and scored.probability.between(0, 1).all()
    )
    margins = np.subtract.outer(
        *(
            scored.probability[scored.issued == label].to_numpy()
            for label in (True, False)
        )
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7
    assert scored.probability.mean() == pytest.approx(scored.issued.mean(), abs=0.05)

    assert_same_rows(credential_prediction(spark, other_ending), predictions)
    assert_same_rows(
        credential_prediction(
            spark,
            load_tables_with_overrides(spark, sample, credential_rows=[]),
            tmp_path,
            train=False,
        ),
        predictions,
    )


def test_completion_forecast_beats_baseline_without_leakage(
    spark, sample, learners, other_ending, tmp_path
):
    forecast = completion_forecast(spark, sample, tmp_path).toArrow()
    scored = forecast.to_pandas().merge(learners, validate="1:1")
    assert (
        len(scored) == learners.is_new.sum()
        and scored.forecast_pct.between(0, 100).all()
    )
    baseline_mae = (
        (scored.pct_completed - learners.pct_completed[~learners.is_new].median())
        .abs()
        .mean()
    )
    assert (
        scored.pct_completed - scored.forecast_pct
    ).abs().mean() <= 0.55 * baseline_mae

    assert_same_rows(completion_forecast(spark, other_ending), forecast)
    assert_same_rows(
        completion_forecast(spark, sample, tmp_path, train=False), forecast
    )


def test_segments_are_compact_ordered_and_independent_of_partitioning(
    spark, sample, request
):
    segments_df = engagement_segments(spark, sample)
    sql = """
        SELECT course, email, coalesce(pct_completed / 100, 0) AS completion,
               sessions / (SELECT count(DISTINCT session_label) FROM attendance_log a
                           WHERE a.course = e.course) AS attendance,
               modules / (SELECT count(DISTINCT module_name) FROM survey_submissions s
                          WHERE s.course = e.course) AS participation
        FROM learner_engagement e"""
    assert_same_rows(
        segments_df.drop("segment"),
        run_sql(
            sample, sql, "learner_engagement", "attendance_log", "survey_submissions"
        ),
    )

    segments_table = segments_df.toArrow()
    segments_pdf = segments_table.to_pandas()
    by_segment = segments_pdf.groupby("segment")[ENGAGEMENT_METRICS]
    assert list(by_segment.mean().sort_values("completion").index) == [0, 1, 2, 3]
    within_sum_of_squares, total_sum_of_squares = (
        ((segments_pdf[ENGAGEMENT_METRICS] - centroid) ** 2).sum().sum()
        for centroid in (
            by_segment.transform("mean"),
            segments_pdf[ENGAGEMENT_METRICS].mean(),
        )
    )
    assert within_sum_of_squares <= 0.16 * total_sum_of_squares

    request.getfixturevalue("many_tasks")
    assert_same_rows(engagement_segments(spark, sample), segments_table)


def test_story_kind_is_predicted_from_text_without_label_leakage(
    spark, sample, tmp_path
):
    sql = """
        SELECT course, row_id, [c.answer FOR c IN cells IF starts_with(c.question, 'What kind of story')][1] AS kind
        FROM module_submissions WHERE is_latest AND contains(lower(module_name), 'share a story')"""
    stories = run_sql(sample, sql, "module_submissions").to_pandas()
    predictions = story_kind_prediction(spark, sample, tmp_path).toArrow()
    scored = predictions.to_pandas().merge(stories, validate="1:1")
    assert (
        len(scored)
        == (stories.course.str.contains(LATEST_TERM) | (stories.kind == "")).sum()
    )
    labels = set(stories.kind) - {""}
    assert set(scored.predicted_kind) <= labels
    assert (scored.kind == scored.predicted_kind)[scored.kind != ""].mean() >= 0.65

    tables = Tables(spark, str(sample))
    relabelled = F.transform(
        "answers",
        lambda answer: F.when(answer.isin(labels), min(labels)).otherwise(answer),
    )
    tables = tables.using(
        survey_rows=tables["survey_rows"].withColumn("answers", relabelled)
    )
    assert_same_rows(
        story_kind_prediction(spark, tables, tmp_path, train=False), predictions
    )


def test_synthetic_themes_are_recovered_and_attributed_to_groups(spark, handmade):
    rng = random.Random(5)
    words = {
        "Gardeners": "soil seed harvest compost",
        "Sailors": "anchor mast harbour tide",
    }
    authors = [
        (group, f"{group}{index}@example.org")
        for group in words
        for index in range(150)
    ]
    survey_rows = [
        make_submission_row(
            row_id,
            12,
            email,
            "9/1/2023 9:00:00",
            [" and the ".join(rng.choices(words[group].split(), k=12))],
        )
        for row_id, (group, email) in enumerate(authors)
    ]
    survey_rows.append(
        make_submission_row(999, 12, "silent@example.org", None, [None, "42 🙂"])
    )
    roster_rows = [
        row
        for group, email in [*authors, ("Silent", "silent@example.org")]
        for row in make_roster_rows(DEMO_COURSE, group, [email])
    ]

    tables = load_tables_with_overrides(
        spark, handmade, survey_rows=survey_rows, roster_rows=roster_rows
    )
    themes_pdf = reflection_themes(
        spark, tables, themes=2, words_per_theme=4
    ).toPandas()
    assert themes_pdf.groupby("group_name").share.sum().to_dict() == pytest.approx(
        {"Gardeners": 1, "Sailors": 1}
    )
    top_themes = themes_pdf[themes_pdf.share > 0.8].set_index("group_name")
    assert top_themes.reflections.to_dict() == {"Gardeners": 150, "Sailors": 150}
    assert all(
        sorted(top_themes.theme_words[group].split()) == sorted(words[group].split())
        for group in words
    )


def test_rare_word_theme_is_recovered_from_large_vocabulary(spark, handmade):
    # 12,000 synthetic words occur six times each, while the Sailors group's words occur only five times.
    common_words = ["".join(letters) for letters in product("bcdfghjklmn", repeat=4)][
        :12_000
    ]
    texts = [("Others", " ".join(common_words))] * 6 + [
        ("Sailors", "anchor mast harbour tide")
    ] * 5
    survey_rows = [
        make_submission_row(n, 12, f"{n}@example.org", "9/1/2023 9:00:00", [text])
        for n, (_, text) in enumerate(texts)
    ]
    roster_rows = [
        row
        for n, (group, _) in enumerate(texts)
        for row in make_roster_rows(DEMO_COURSE, group, [f"{n}@example.org"])
    ]
    tables = load_tables_with_overrides(
        spark, handmade, survey_rows=survey_rows, roster_rows=roster_rows
    )
    themes_df = reflection_themes(spark, tables, themes=2, words_per_theme=4)
    top_theme = themes_df.where("group_name = 'Sailors' AND share > 0.8").first()
    assert sorted(top_theme.theme_words.split()) == [
        "anchor",
        "harbour",
        "mast",
        "tide",
    ]
