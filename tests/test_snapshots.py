"""Tables replaced by publishing snapshots: readers see the newest complete one."""

from __future__ import annotations

import os
import tempfile

import pytest

from bugsift.sources import snapshots


def test_newest_committed_snapshot_wins(spark):
    table = tempfile.mkdtemp(prefix="snapshots-")
    with pytest.raises(FileNotFoundError):
        snapshots.read_latest(spark, table)
    snapshots.publish(spark.createDataFrame([(1,)], "v int"), table)
    second = snapshots.publish(spark.createDataFrame([(2,), (3,)], "v int"), table)
    assert snapshots.latest(spark, table).rstrip("/").endswith(os.path.basename(second))
    assert sorted(r["v"] for r in snapshots.read_latest(spark, table).collect()) == [2, 3]

    # A newer folder without _SUCCESS stands for a write that did not finish: readers skip it.
    unfinished = os.path.join(table, "snapshot=999999999999999-unfinished")
    os.makedirs(unfinished)
    assert sorted(r["v"] for r in snapshots.read_latest(spark, table).collect()) == [2, 3]


def test_publish_keeps_partitioning(spark):
    table = tempfile.mkdtemp(prefix="snapshots-")
    rows = [("cc", 1), ("priority", 2)]
    path = snapshots.publish(spark.createDataFrame(rows, "attribute string, id long"), table, partition_by=["attribute"])
    listed = sorted(n for n in os.listdir(path.replace("file:", "")) if not n.startswith("."))
    assert listed == ["_SUCCESS", "attribute=cc", "attribute=priority"]
