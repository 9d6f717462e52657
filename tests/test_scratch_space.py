"""Test cleanup of temporary tables and shuffle files."""

import time
from pathlib import Path
from urllib.parse import urlparse

from hypocaust.session import materialise_as_parquet, release_shuffles, working_tables


def test_context_exit_deletes_only_working_tables(spark):
    with working_tables(spark) as materialise:
        working_df = materialise(spark.range(5))
        paths = [Path(urlparse(uri).path) for uri in working_df.inputFiles()]
        retained_df = materialise_as_parquet(working_df)
        assert paths and all(map(Path.exists, paths))
    assert not any(map(Path.exists, paths))
    assert retained_df.count() == 5


def test_releases_shuffle_of_just_completed_job(spark):
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_id = jvm_sc.newShuffleId() + 1
    df = spark.range(100).repartition(3)
    df.collect()
    assert tracker.containsShuffle(shuffle_id)
    del df
    release_shuffles(spark)
    deadline = time.monotonic() + 30
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not tracker.containsShuffle(shuffle_id)
