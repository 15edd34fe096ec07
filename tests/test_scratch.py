"""Tests that shuffle files are cleaned up after a write completes."""

import time
from pathlib import Path

import pytest

from kinrec.sources.scratch import materialize


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("stored", [False, True], ids=["scratch", "store"])
def test_write_cleans_up_shuffle_files_and_preserves_spark_conf(spark, store, stored):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    df = spark.range(1_000).repartition(3, "id")
    if stored:
        with store.update() as transaction:
            written_df = transaction.replace("numbers", df)
    else:
        written_df = materialize(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert conf_before.items() <= spark.conf.getAll.items()
    assert written_df.count() == 1_000
