"""Revised daily figures, shareable posts, flat tables, country words and the typed country numbers."""

import re
from datetime import date, datetime, timezone

import pytest

from plover.plans import daily, flat, results, sharing, trends
from plover.schema import STREAM_SCHEMA
from tests.conftest import assert_same_rows, duck, rows_of_spark


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def post(i, user, made, arrived, **more):
    """A made-up delivery of a post."""
    return {"id": i, "user": {"id": user}, "timestamp_ms": str(int(made.timestamp() * 1000)), "received_at": arrived} | more


def notice(i, arrived):
    return {"delete": {"status": {"id": i}}, "received_at": arrived}


@pytest.fixture(scope="module")
def stream(spark):
    return lambda *rows: spark.createDataFrame(list(rows), STREAM_SCHEMA)


def test_late_posts_and_deletions_revise_a_day(spark, stream, tmp_path):
    report = daily.DailyReport(spark, str(tmp_path / "report"))
    first = stream(post(1, 7, at(2), at(2, 1)), post(2, 7, at(2), at(2, 1)), post(3, 8, at(2), at(2, 2)), notice(9, at(2, 3)))
    second = stream(post(4, None, at(2), at(3)), post(9, 7, at(2), at(3)), post(1, 7, at(3), at(3, 1), retweet_count=1),
                    {"id": 5, "timestamp_ms": "soon", "received_at": at(3)})
    third = stream(notice(1, at(4)), notice(2, at(4)), notice(3, at(4)))
    want = {(date(2026, 3, 2), date(2026, 3, 2), 3, 2)}
    report.run(first, date(2026, 3, 2))
    assert {tuple(r) for r in report.revisions().collect()} == want
    report.run(second, date(2026, 3, 3))  # post 1 moves to the next day, and post 4 has no author
    want |= {(date(2026, 3, 3), date(2026, 3, 3), 1, 1)}
    assert {tuple(r) for r in report.figures().collect()} == {(date(2026, 3, 2), 3, 2), (date(2026, 3, 3), 1, 1)}
    report.run(third, date(2026, 3, 4))
    want |= {(date(2026, 3, 4), date(2026, 3, 2), 1, 0), (date(2026, 3, 4), date(2026, 3, 3), 0, 0)}
    assert {tuple(r) for r in report.revisions().collect()} == want
    for records, run_date in ((third, date(2026, 3, 4)), (first, date(2026, 3, 2))):
        daily.DailyReport(spark, str(tmp_path / "report")).run(records, run_date)
        assert {tuple(r) for r in report.revisions().collect()} == want


def test_a_run_that_stopped_half_way_is_completed(spark, stream, tmp_path, monkeypatch):
    report = daily.DailyReport(spark, str(tmp_path / "report"))
    report.run(stream(post(1, 7, at(2), at(2))), date(2026, 3, 2))
    moved = stream(post(1, 7, at(3), at(3)))
    with monkeypatch.context() as broken:
        broken.setattr(report._log, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report.run(moved, date(2026, 3, 3))
    report.run(moved, date(2026, 3, 3))
    assert {tuple(r) for r in report.figures().collect()} == {(date(2026, 3, 2), 0, 0), (date(2026, 3, 3), 1, 1)}


def test_daily_revisions_equal_fresh_reports(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/stream_posts.parquet")
    assert_same_rows(daily.daily_report_revisions(posts, str(tmp_path / "report")), duck(sf001), daily.DAILY_REPORT_REVISIONS_SQL)


def test_deletions_spread_along_repost_chains(stream, tmp_path):
    def repost(i, of, **more):
        return post(i, i % 3, at(2), at(2), retweeted_status={"id": of}, text=f"RT @some_1: {i}", **more)

    posts = stream(post(1, 1, at(2), at(2)), repost(2, 1), repost(3, 2), repost(4, 3), notice(1, at(4)),  # gone to the end of the chain
                   repost(11, 10), repost(12, 11), notice(10, at(1)),  # the deleted post was never delivered
                   repost(20, 21), repost(21, 20), repost(22, 99),  # a loop, and an original outside the data
                   repost(30, 31), repost(31, 32), notice(31, at(3)), post(32, 2, at(2), at(2), text="@a b@c-d @é @"))
    kept = sharing.shareable_posts(posts, str(tmp_path / "shared"), b"k" * 32).collect()
    assert sorted(r.text for r in kept) == sorted(["RT @user: 20", "RT @user: 21", "RT @user: 22", "@user b@user-d @é @"])


def test_pseudonyms_need_the_key(spark, stream, tmp_path, odd):
    posts = spark.read.parquet(f"{odd}/stream_posts.parquet")
    one, other = (sharing.shareable_posts(posts, str(tmp_path / k), k.encode() * 32) for k in "ab")
    authors = {r.author for r in one.select("author").distinct().collect()}
    assert one.columns == ["author", "day", "lang", "text"] and one.count() == other.count() > 0
    assert not authors & {r.author for r in other.where("author is not null").select("author").distinct().collect()} - {None}
    ids = duck(odd).execute('SELECT count(DISTINCT "user".id) FROM stream_posts').fetchone()[0]
    assert ids * 0.9 < len(authors - {None}) <= ids
    close = [2**40, 2**40 + 1, -1, 0]
    names = stream(*[post(i, user, at(2), at(2)) for i, user in enumerate(close)])
    coded = {r.author for r in sharing.shareable_posts(names, str(tmp_path / "close"), b"c" * 16).collect()}
    assert len(coded) == 4 and len({c[:8] for c in coded}) == 4


def test_flat_tables(spark, odd, sf001, tmp_path):
    for name, folder in (("odd", odd), ("small", sf001)):
        posts = spark.read.parquet(f"{folder}/stream_posts.parquet")
        assert_same_rows(flat.flat_tables(posts, str(tmp_path / name)), duck(folder), flat.FLAT_TABLES_SQL)
        for table in ("posts", "hashtags", "mentions", "urls", "authors"):
            kinds = {kind.split("<")[0] for _, kind in spark.read.parquet(str(tmp_path / name / table)).dtypes}
            assert not kinds & {"array", "struct", "map"}
    assert {tuple(r) for r in flat.flat_tables(posts.where("false"), str(tmp_path / "none")).collect()} == {
        (t, 0, 0) for t in ("posts", "hashtags", "mentions", "urls", "authors")}
    tables = flat.flatten_posts(posts.where("id is not null").dropDuplicates(["id"]))
    lost = tables["posts"].orderBy("id").limit(1)
    found = flat.broken_references(tables | {"posts": tables["posts"].join(lost, "id", "left_anti")})
    assert {r.id for r in found.collect()} <= {lost.first().id}


def test_country_words_have_the_worked_out_lifts(spark, stream):
    posts = stream(*[post(i, i, at(2), at(2), text=text) for i, text in enumerate(["Pasta pasta virus", "virus", "", "Virus, virus!", None, "tea é_1"])])
    accounts = spark.createDataFrame([(i, at(1), place) for i, place in enumerate(["Italy", "italy", "Italy", "nowhere", None, "UK"])],
                                     "user_id long, observed_at timestamp, location string")
    names = spark.createDataFrame([("Italy", "IT"), ("UK", "GB")], "alias string, country_code string")
    places = spark.createDataFrame([], "name string, country string, country_code string")
    terms = spark.createDataFrame([], "term string, country_code string")
    got = {(r.country_code, r.word): (r.n_posts, round(r.lift, 9)) for r in trends.country_vocabulary(posts, accounts, places, terms, names).collect()}
    # Six posts, three of them from Italy; two of the three posts with the word virus are Italian.
    assert got == {("IT", "pasta"): (1, 2.0), ("IT", "virus"): (2, round((2 / 3) / (3 / 6), 9)), ("GB", "tea"): (1, 6.0), ("GB", "é_1"): (1, 6.0)}


def test_typed_numbers_beside_counted_ones(spark, odd):
    posts = spark.read.parquet(f"{odd}/stream_posts.parquet")
    rows = {r.country: tuple(r)[1:] for r in results.country_numbers_check(posts).collect()}
    counted = dict(results.country_mentions(posts).collect())
    assert rows == {c: (n, counted.get(c, 0), counted.get(c, 0) - int(n)) for c, n in results.TYPED_COUNTRY_NUMBERS}
    assert spark.sql("SELECT sum(CAST(number AS INT)) FROM country_numbers").first()[0] == 186
    assert rows_of_spark(results.country_numbers_check(posts.where("false"))) == rows_of_spark(
        spark.createDataFrame([(c, n, 0, -int(n)) for c, n in results.TYPED_COUNTRY_NUMBERS]))


def test_a_daily_run_reads_only_its_own_date(spark, sf001, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(daily.DailyReport, "run", lambda self, records, run_date: read.append((records._jdf.queryExecution().toString(), run_date)))
    daily.daily_report_revisions(spark.read.parquet(f"{sf001}/stream_posts.parquet"), str(tmp_path / "report"))
    assert read and all(re.search(rf"PartitionFilters: \[.*run_date#\d+ = {run_date}", plan) for plan, run_date in read)
