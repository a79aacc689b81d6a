"""Delivered and withheld posts per hour."""

from datetime import datetime, timezone

import pytest

from plover.plans import completeness
from plover.schema import STREAM_SCHEMA
from tests.conftest import assert_same_rows, dataset, duck

HOUR = 3_600_000
START = 1_772_409_600_000  # 2026-03-02, midnight


def test_counts_go_on_over_hours_and_start_again_with_a_connection(spark):
    arrived = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def notice(ms, track):
        """A made-up rate-limit notice."""
        return {"limit": {"track": track, "timestamp_ms": ms if ms is None else str(ms)}, "received_at": arrived}

    rows = [notice(START + 5, 10), notice(START + 9, 14), notice(START + 9, 14),  # 10 + 4
            notice(START + 2 * HOUR, 20), notice(START + 2 * HOUR + 1, 3),  # 6 since two hours before, then a new connection
            notice(START + 3 * HOUR, 3), notice(None, 99), notice(START, None), notice("soon", 99)]
    rows += [{"id": i, "timestamp_ms": ms, "received_at": arrived}
             for i, ms in ((1, str(START)), (1, str(START)), (2, str(START + 1)), (3, str(START + HOUR)), (4, "soon"), (5, None))]
    posts = spark.createDataFrame(rows, STREAM_SCHEMA)
    got = {(r.hour.hour, r.n_posts, r.n_withheld, r.delivered_share) for r in completeness.stream_completeness(posts).collect()}
    assert got == {(0, 2, 14, 0.125), (1, 1, 0, 1.0), (2, 0, 9, 0.0), (3, 0, 0, None)}
    assert completeness.stream_completeness(posts.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_equals_the_sql(spark, name):
    folder = dataset(name)
    assert_same_rows(completeness.stream_completeness_from(spark, folder), duck(folder), completeness.STREAM_COMPLETENESS_SQL)
