"""Test the pipeline on a synthetic corpus with one targeted case per stage, and every report on empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from rollbook import storage
from rollbook.llm import __main__ as command_line
from rollbook.llm.reports import REPORTS
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import materialize
from tests.llm.support import prose
from tests.support import assert_same_rows, fail, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, n_chars bigint, row string, epoch string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def write_corpus(spark, corpus_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        create_local_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    texts = {doc_id: " ".join(prose(doc_id, 100)) for doc_id in range(40)}
    low_quality = {
        doc_id: "### ".join(prose(doc_id, 100)) for doc_id in range(100, 120)
    }
    texts |= {
        **low_quality,
        200: None,
        201: "",
        202: "too short",
        300: texts[1],
        301: f"{texts[2]} and more",
    }
    # This is a fake password.
    texts[4] += " password=hunter22"
    rows = [
        (doc_id, text, "a" if doc_id % 2 else None, len(text or ""), "r", "k")
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality), 0)
        for doc_id in [*range(30), *range(100, 116)]
    ]
    benchmark_text = " ".join(prose(3, 100)[20:40])
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[0]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs.append(sorted(collect_sorted_rows(docs), key=lambda row: row[0]))
    filtered, deduplicated, decontaminated, masked, mixed = outputs
    assert filtered == [rows[0], *rows[:40], *rows[-2:]]
    assert deduplicated == rows[:40]
    assert decontaminated == rows[:3] + rows[4:40]
    masked_text = texts[4].replace("hunter22", "[SECRET]")
    assert masked == [
        *rows[:3],
        (4, masked_text, None, len(masked_text), "r", "k"),
        *rows[5:40],
    ]
    assert {row[:-1] for row in mixed} == set(masked)
    assert [sum(row[2] == source for row in mixed) for source in ("a", None)] == [
        38,
        21,
    ]


def test_very_long_line_passes_all_stages_with_only_its_secret_masked(spark, tmp_path):
    # This is a fake password.
    text = f"{' '.join(prose('long', 200_000))} password%{'25' * 5}3Dhunter22 end"
    rows = [
        (doc_id, f"{text}{suffix}", "a", 0, "r", "mine")
        for doc_id, suffix in enumerate(["", " and more"])
    ]
    masked = text.replace("hunter22", "[SECRET]")
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, documents=rows))
    )
    assert sorted(actual) == [
        (0, masked, "a", len(masked), "r", "mine", epoch) for epoch in range(2)
    ]


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    texts = [" ".join(prose(doc_id % 5, 100)) for doc_id in range(8)]
    rows = [
        (doc_id, text, "a", len(text), "r", "k") for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(spark, tmp_path, documents=rows)
    output_dir = str(tmp_path / "stages")
    expected = collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir))
    create_marker = storage.create_marker

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            storage,
            "create_marker",
            lambda _, path: (
                fail() if "/secret_scan/" in path else create_marker(spark, path)
            ),
        )
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)

    completed_stages = [(name, fail) for name, _ in corpus_pipeline.STAGES[:3]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[3:]
    )
    stage_dirs = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
    assert {row[0] for row in expected} == set(range(5))
    assert_same_rows(spark.read.parquet(stage_dirs["source_mix"]), expected)
    assert (
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
        == stage_dirs
    )


def test_cli_writes_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    # This is a fake password.
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(1, "password=hunter22", "a", 17, "r", "k")]
    )
    command_line.main(
        ["secret_findings", "--corpus", corpus_dir, "--output", f"{tmp_path}/found"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found").select("doc_id", "spans")
    ) == [(1, "assign:0:17")]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty, job):
    assert collect_sorted_rows(job(spark, empty)) == []
