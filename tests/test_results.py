"""SQL over a registered name, saving a result and reading it back, overwriting."""

import json

from pyspark.sql import functions as F

from plover.plans import results
from plover.plans import saved_analyses as sa
from tests.conftest import rows_of_spark


def test_sql_view_equals_language_frequency(spark, sf01):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    assert rows_of_spark(results.sql_view(posts)) == rows_of_spark(sa.language_frequency(posts))


def test_roundtrip(spark, odd, tmp_path):
    posts = spark.read.parquet(f"{odd}/stream_posts.parquet")
    path = str(tmp_path / "rt")
    back = results.write_result_roundtrip(posts, path)
    files = [p for p in (tmp_path / "rt").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    want = [(r.hashtag, r.n) for r in sa.hashtag_frequency(posts).collect()]
    got = sorted(back.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == list(range(1, len(want) + 1))
    assert [(r.hashtag, r.n) for r in got] == want


def test_overwrite(spark, sf01, tmp_path):
    posts = spark.read.parquet(f"{sf01}/stream_posts.parquet")
    got = results.overwrite_result(posts, str(tmp_path / "ow"))
    assert rows_of_spark(got) == rows_of_spark(sa.posts_by_country(posts))
    files = [p for p in (tmp_path / "ow").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1


def test_a_large_ordered_result_is_sorted_in_parallel_and_saved_as_one_file(spark, tmp_path):
    from plover.sources.sinks import write_result

    rows = spark.range(0, 50_000, 1, 6).select((F.col("id") * 7919 % 50_021).alias("k"), F.when(F.col("id") % 3 > 0, "é\n").alias("v"))
    path = str(tmp_path / "result")
    spark.range(3).write.json(path)  # an earlier result of several files
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_result(rows, path, order_by=[F.col("k").desc()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for f in (tmp_path / "result").iterdir() if f.name.startswith("part-")]
    assert len(files) == 1 and [f.name for f in tmp_path.iterdir()] == ["result"]
    saved = [json.loads(line) for line in files[0].read_text(encoding="utf-8").splitlines()]
    assert saved == [{"k": r.k, "v": r.v} for r in sorted(rows.collect(), key=lambda r: -r.k)]
    write_result(rows.where("false"), path, order_by=[F.col("k")])
    assert spark.read.text(path).count() == 0
