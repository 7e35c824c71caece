"""Tests for tables persisted across runs."""

from __future__ import annotations

import pytest

from rollbook import storage
from tests.support import assert_same_rows, fail


def test_table_is_rebuilt_only_if_uncommitted(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "create_marker", fail)
        storage.get_or_build_table(spark, str(tmp_path), lambda: spark.range(5))

    table_path = storage.get_or_build_table(
        spark, str(tmp_path), lambda: spark.range(2)
    )
    assert storage.get_or_build_table(spark, str(tmp_path), fail) == table_path
    assert_same_rows(spark.read.parquet(table_path), [(0,), (1,)])
