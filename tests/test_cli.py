"""The command line runs one analysis over a dataset folder."""

import pytest

from plover.__main__ import find_analysis, main
from plover.plans import saved_analyses
from tests.conftest import rows_of_spark


def test_run_writes_the_analysis(spark, sf001, tmp_path):
    out = str(tmp_path / "tags")
    assert main(["run", "hashtag_frequency", sf001, out]) == 0
    want = saved_analyses.hashtag_frequency_from(spark, sf001)
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(want)


def test_unknown_analysis():
    with pytest.raises(SystemExit):
        find_analysis("no_such_analysis")
