"""Streamed time windows that are written once: every sample ends up in its windows or among the late ones."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

from evpulse.operators import samples
from evpulse.streaming import final_windows as final
from tests.rows import frame, sample, stamp


def test_a_hot_vehicle_is_joined_hour_by_hour(spark):
    rows = samples.valid_samples(frame(spark, [dict(sample("EV-A", i), timestamp=stamp(i, 600_000)) for i in range(60)]))
    joined = samples.with_vehicle_values(rows, final.clocks(rows, 0))
    counts = defaultdict(int)
    for r in joined.collect():
        counts[r.closed] += 1
    assert list(counts.values()) == [60]


def test_the_stream_of_a_table_gives_all_windows(spark, data_dir, scratch):
    from evpulse.plans import monitor

    for folder in ("odd", "sf0.001"):
        got = final.final_time_windows_stream(spark, f"{data_dir}/{folder}", f"{scratch}/{folder}")
        want = monitor.time_windows(spark, f"{data_dir}/{folder}")
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
