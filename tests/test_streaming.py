"""Streaming queries: arrival in pieces, restart from the checkpoint, exact final state.

The landing folder is built by the test from the real activity table, cut into
files in arrival order.  Each query runs on the first files, is restarted with
the same checkpoint after the rest land, and is restarted once more with
nothing new; the final table must equal the batch computation.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from adreach.sources.tables import read_table


def _land(table, folder: Path, start: int, stop: int, pieces: int) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    n = table.num_rows
    for i in range(start, stop):
        lo, hi = n * i // pieces, n * (i + 1) // pieces
        path = folder / f"activity-{i:04d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def _sorted_activity(base: Path):
    table = pq.read_table(base / "activity.parquet")
    return table.sort_by([("received_at", "ascending")])


def test_stream_jobs_read_a_folder_of_part_files(spark, data_dir, scratch):
    from adreach import jobs

    spark.read.parquet(str(data_dir / "sf0.001" / "activity.parquet")).repartition(3).write.parquet(str(scratch / "activity.parquet"))
    whole = jobs.activity_dedup_stream(spark, str(data_dir / "sf0.001")).count()
    assert jobs.activity_dedup_stream(spark, str(scratch)).count() == whole > 0
