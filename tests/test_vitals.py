import datetime as dt
import math
import os

import numpy as np
import pandas as pd

UTC = dt.timezone.utc


def brute_psi(pdf, base, live, bins=10, floor=1e-4):
    pdf = pdf.sort_values("ingest_ts").drop_duplicates("reading_id", keep="first")
    pdf = pdf[pdf.value.notna() & (pdf.value != -1)]
    out = {}
    for metric, g in pdf.groupby("metric"):
        b = np.sort(g[(g.event_ts >= base[0]) & (g.event_ts < base[1])].value.to_numpy())
        q = g[(g.event_ts >= live[0]) & (g.event_ts < live[1])].value.to_numpy()
        if len(b) == 0 or len(q) == 0:
            continue
        edges = [b[math.ceil(i * len(b) / bins) - 1] for i in range(1, bins)]
        pb = np.bincount([1 + sum(e < v for e in edges) for v in b], minlength=bins + 1)[1:] / len(b)
        qb = np.bincount([1 + sum(e < v for e in edges) for v in q], minlength=bins + 1)[1:] / len(q)
        pb = np.where(pb == 0, floor, pb)
        qb = np.where(qb == 0, floor, qb)
        out[metric] = (len(b), len(q), float(((qb - pb) * np.log(qb / pb)).sum()))
    return out


def test_clock_that_runs_ahead_costs_no_readings(spark, tmp_path):
    from tillroll.sources.tables import VITAL_READINGS
    from tillroll.streaming import vitals as live
    t0, minute = dt.datetime(2024, 3, 1, tzinfo=UTC), dt.timedelta(minutes=1)
    reading = lambda i, event, arrival: (i, 7, "d", "spo2", 90.0 + i, "%", t0 + event * minute, t0 + arrival * minute)
    # Readings made up for the test: (id, minute of the event, minute of the arrival).
    nights = [[[(1, 1, 1), (2, 1441, 2)], [(3, 2, 3), (4, 6, 7)]], [[(5, 3, 14), (6, 4, 16)], [(7, 7, 40)], [(8, 60, 61)]]]
    folder = lambda name: str(tmp_path / name)
    for night in nights:
        for rows in night:
            spark.createDataFrame([reading(*r) for r in rows], VITAL_READINGS).coalesce(1).write.mode("append").parquet(folder("in"))
        query = live.downsample_stream(spark, folder("in"), folder("out"), folder("checkpoint"), files_per_batch=1)
    found = spark.read.parquet(folder("out")).selectExpr("unix_seconds(window_start) s", "n_readings", "max_value").collect()
    start = int(t0.timestamp())
    assert sorted(map(tuple, found)) == [(start, 3, 95.0), (start + 300, 1, 94.0)]
    assert live.late_readings(query) == 2


def test_windows_close_once_with_first_copies():
    """A stand-in for Spark's group state, with a clock that the test sets."""
    from tillroll.streaming.vitals import close_windows

    class State:
        exists, hasTimedOut, clock, get, timer = False, False, 0, None, None
        def getCurrentWatermarkMs(self): return self.clock
        def update(self, value): self.exists, self.get = True, value
        def remove(self): self.exists = False
        def setTimeoutTimestamp(self, at): self.timer = at

    state, columns = State(), ["arrived", "reading_id", "start", "closes", "value"]
    rows = [(9_000, 1, 0, 50_000, 5.0), (4_000, 1, 0, 50_000, 3.0), (5_000, 2, 0, 50_000, None), (6_000, 3, 0, 50_000, -1.0),
            (7_000, 4, 0, 50_000, 7.0), (60_000, 5, 0, 50_000, 1.0), (60_000, 6, 60_000, 110_000, 2.0)]
    first = list(close_windows((7, "spo2"), [pd.DataFrame(rows, columns=columns)], state))
    assert [tuple(r)[-1] for f in first for r in f.itertuples()] == [1] and state.timer == 51
    state.hasTimedOut, state.clock = True, 60
    closed = list(close_windows((7, "spo2"), [], state))[0]
    assert closed.iloc[0, 2:].tolist() == [0, 2, 5.0, 3.0, 7.0, 0] and len(closed) == 1 and state.get[2] == [6]
    state.clock = 200
    assert list(close_windows((7, "spo2"), [], state))[0]["n_readings"].tolist() == [1] and not state.exists


def test_patients_of_a_group_have_windows_of_their_own():
    from types import SimpleNamespace

    from tillroll.streaming.vitals import OPEN_READINGS, close_windows

    rows = [(0, 50, 1, 5.0, 4, "7", "spo2"), (0, 50, 1, 6.0, 4, "8", "spo2"), (0, 50, 2, 9.0, 4, "8", "spo2"), (0, 50, 3, 1.0, 60, None, "spo2")]
    state = SimpleNamespace(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 1)
    found = next(close_windows((3,), [pd.DataFrame(rows, columns=list(OPEN_READINGS))], state))
    assert found[["patient", "n_readings", "late_readings"]].values.tolist() == [["7", 1, 0], ["8", 2, 0], [None, 0, 1]]
