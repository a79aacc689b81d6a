"""The versioned table keeps its rows when a read fails or an update stops half-way."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from plover.operators.store import VersionedTable


def _table(spark, path):
    return VersionedTable(spark, str(path), "k long, v string", lambda: F.pmod("k", F.lit(4)).cast("int"))


def _upsert(table, spark, rows):
    new = spark.createDataFrame(rows, "k long, v string")
    table.update(new, lambda old, batch: old.join(batch, "k", "left_anti").unionByName(batch))


def _rows(table):
    return {r.k: r.v for r in table.read().collect()}


def test_updates_touch_only_their_parts(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert _rows(table) == {}
    _upsert(table, spark, [(i, "a") for i in range(8)])
    _upsert(table, spark, [(1, "b"), (9, "b")])
    _upsert(table, spark, [(1, "c")])
    assert _rows(_table(spark, tmp_path)) == {i: "a" for i in range(8)} | {1: "c", 9: "b"}
    assert len(list((tmp_path / "data").glob("folder=*"))) == 2
    assert len(list((tmp_path / "data").glob("folder=*/part=*/*.parquet"))) <= 5


def test_a_failed_read_stops_the_update(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    _upsert(table, spark, [(i, "a") for i in range(8)])
    with monkeypatch.context() as broken:
        def fail(folders):
            raise AnalysisException("storage did not answer")
        broken.setattr(table, "_rows", fail)
        with pytest.raises(AnalysisException):
            _upsert(table, spark, [(1, "b")])
    assert _rows(table) == {i: "a" for i in range(8)}


def test_a_crash_before_the_log_entry_changes_nothing(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    _upsert(table, spark, [(1, "a"), (2, "a")])
    with monkeypatch.context() as broken:
        def crash(*_):
            raise KeyboardInterrupt
        broken.setattr(table, "_commit", crash)
        with pytest.raises(KeyboardInterrupt):
            _upsert(table, spark, [(1, "b")])
    again = _table(spark, tmp_path)
    assert _rows(again) == {1: "a", 2: "a"}
    _upsert(again, spark, [(1, "b")])
    assert _rows(again) == {1: "b", 2: "a"}
