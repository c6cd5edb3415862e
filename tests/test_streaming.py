"""The incremental feed load equals the full load, across restarts and late deliveries."""

from __future__ import annotations

import os
import shutil

import pytest
from storelens.streaming import sinks


def test_an_overwrite_stopped_between_delete_and_move_is_finished(spark, scratch, monkeypatch):
    table, staging = os.path.join(scratch, "t"), os.path.join(scratch, "staging")
    rows = lambda *r: spark.createDataFrame(r, "k int, day int")
    sinks.overwrite_partitions(rows((1, 1), (2, 2)), table, staging, "day")

    def stop(*args):
        shutil.rmtree(os.path.join(table, "day=1"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "_move", stop)
        sinks.overwrite_partitions(rows((1, 1), (3, 1)), table, staging, "day")
    for _ in range(2):
        sinks.finish_overwrite(spark, table, staging)
        assert sorted(map(tuple, spark.read.parquet(table).collect())) == [(1, 1), (2, 2), (3, 1)]
