"""Feed scanning checked against Python's own JSON parser, line by line."""

import json

from pyspark.sql import functions as F

from plover.plans import feed as feed_jobs
from plover.plans.report import ANALYSES, report_from_files, run_report
from plover.sources.feed import feed_records, json_scan_inferred


def _expected(line):
    """Brute-force reading of one feed line with the standard library."""
    text = line[1:] if line.startswith("﻿") else line
    if not text.strip() or not text.strip("﻿").strip():
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None, None, None, None)

    def typed(v, kind):
        if kind is int:
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        if kind is bool:
            return v if isinstance(v, bool) else None
        return v if isinstance(v, str) else None

    def path(o, *keys):
        for k in keys:
            if not isinstance(o, dict):
                return None
            o = o.get(k)
        return o

    tags = path(obj, "entities", "hashtags")
    if isinstance(tags, list):
        tags = tuple(typed(t.get("text"), str) if isinstance(t, dict) else None for t in tags)
    else:
        tags = None
    return (True, typed(obj.get("id"), int), typed(obj.get("created_at"), str),
            typed(obj.get("lang"), str), typed(path(obj, "user", "screen_name"), str),
            typed(path(obj, "user", "verified"), bool), typed(obj.get("retweet_count"), int),
            typed(path(obj, "delete", "status", "id"), int), tags)


def _odd_lines(spark):
    # Lines made up for the test: damaged and oddly typed feed records.
    raw = ['{"id":1,"lang":"en","user":{"verified":"true","screen_name":"a"},"retweet_count":"12"}',
           '{"id":2,"lang":"en","retweet_count":3,}', '{"id":3,"lang":"e', '   ', '',
           '﻿{"id":4,"created_at":"Tue Jan 02 09:05:07 +0000 2024"}',
           '{"id":5} trailing', '{"id":6}{"id":7}', '[1,2]', 'null',
           '{"id":8,"entities":{"hashtags":[{"text":"a"},{"text":null},{}]},"extra":[1,{"b":2}]}',
           '{"delete":{"status":{"id":99,"user_id":3},"timestamp_ms":"1"}}', '{"id": 9.5}',
           '{"id":1}]', '{"id":1}],[garbage', "{'id':1}", '{"lang":5}', '{"lang":true,"created_at":{"a":1}}']
    return spark.createDataFrame([(i, "f.jsonl", i + 1, l) for i, l in enumerate(raw)],
                                 "line_id bigint, file_name string, line_no bigint, line string")


def _check_scan(lines):
    got = {r.line_id: (r.parsed, r.id, r.created_at, r.lang, r.screen_name, r.verified,
                       r.retweet_count, r.delete_id,
                       tuple(r.hashtags) if r.hashtags is not None else None)
           for r in feed_jobs.json_scan(lines).collect()}
    want = {}
    for r in lines.collect():
        e = _expected(r.line)
        if e is not None:
            want[r.line_id] = e
    assert got == want


def test_scan_made_up_lines(spark):
    _check_scan(_odd_lines(spark))


def test_scan_feed(spark, sf01, odd):
    for folder in (sf01, odd):
        _check_scan(spark.read.parquet(f"{folder}/feed_lines.parquet"))


def test_quarantine_equals_unparsed(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/feed_lines.parquet")
    bad = {r.line_id for r in feed_jobs.json_quarantine(lines).collect()}
    unparsed = {r.line_id for r in feed_jobs.json_scan(lines).where(~F.col("parsed")).collect()}
    assert bad == unparsed and len(bad) > 0


def test_inferred_scan(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/feed_lines.parquet")
    out = json_scan_inferred(lines, str(tmp_path / "text"))
    assert "user" in out.columns and "_corrupt_record" in out.columns
    n_ok = lines.where(F.trim("line") != "").count()
    assert out.count() == n_ok


def test_report_counts_match_analyses(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/feed_lines.parquet")
    manifest = {r.analysis: r.n_rows for r in run_report(feed_records(lines), str(tmp_path / "r")).collect()}
    records = feed_records(lines)
    assert list(manifest) == sorted(n for n, _, _ in ANALYSES) or len(manifest) == 10
    for name, fn, _ in ANALYSES:
        assert manifest[name] == fn(records).count(), name
    # the saved ranking file is in its order
    saved = spark.read.text(str(tmp_path / "r" / "hashtag_frequency")).collect()
    rows = [json.loads(r.value) for r in saved]
    assert rows == sorted(rows, key=lambda d: (-d["n"], d["hashtag"].encode()))
    # a second run replaces the first
    run_report(feed_records(lines.limit(10)), str(tmp_path / "r"))
    assert len(spark.read.text(str(tmp_path / "r" / "hashtag_frequency")).collect()) <= 10



def test_report_reads_a_folder_of_files(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    for i in range(2):
        lines.where(F.col("line_id") % 2 == i).select("line").write.text(str(tmp_path / "files" / f"hour={i}"))
    stored = {r.analysis: r.n_rows for r in run_report(feed_records(lines), str(tmp_path / "a")).collect()}
    rows = report_from_files(spark, str(tmp_path / "files"), str(tmp_path / "b")).collect()
    assert {r.analysis: r.n_rows for r in rows} == stored
    saved = [json.loads(r.value)["n"] for r in spark.read.text(str(tmp_path / "b" / "hashtag_frequency")).collect()]
    assert next(r.total for r in rows if r.analysis == "hashtag_frequency") == sum(saved)
