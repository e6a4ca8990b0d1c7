"""Bucketed per-key sequences equal a plain ordered scan, for a hot key
spread over many days and keys with one row."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidewatch.plans.sequences import running_max_before_or_at, running_moments_before, with_previous


def _rows():
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 10, 1)
    rows = []
    for i in range(600):  # one hot key over about 40 days, with gaps of whole days
        rows.append((1, t0 + dt.timedelta(minutes=97 * i + (i // 50) * 1440), rnd.choice([5, 5, 5, 7, None, 9])))
    for k in range(2, 40):  # many small keys, some with a single row
        for j in range(k % 4):
            rows.append((k, t0 + dt.timedelta(hours=30 * j + k), rnd.choice([1, 2, None])))
    return rows


def test_previous_and_running_values_match_a_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t timestamp, v long")
    seq = with_previous(df, "k", "t", ["v"])
    seq = running_max_before_or_at(seq, "k", "t", F.when(F.col("v") == 5, F.col("t")), "last5")
    seq = running_moments_before(seq, "k", "t", F.col("v").cast("double"))
    got = {(r["k"], r["t"]): r for r in seq.collect()}
    assert len(got) == len(rows)
    by_key: dict[int, list] = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        prev, last5, seen = None, None, []
        for t, v in items:
            r = got[(k, t)]
            assert r["prev_v"] == prev
            if v == 5:
                last5 = t
            assert r["last5"] == last5
            xs = [x for x in seen if x is not None]
            assert r["_n"] == len(xs)
            assert math.isclose(r["_sum"], float(sum(xs)))
            assert math.isclose(r["_sumsq"], float(sum(x * x for x in xs)))
            prev = v
            seen.append(v)


def test_positions_in_group_spread_over_partitions(spark):
    from tidewatch.plans.sequences import positions_in_group

    rows = [("hot", i * 3 % 1001, f"id{i}") for i in range(1000)] + [("cold", 5, "c1"), ("cold", 2, "c2")]
    df = spark.createDataFrame(rows, "g string, seq long, id string")
    got = {(r["g"], r["id"]): r["position"] for r in positions_in_group(df, ["g"], ["seq", "id"], 7).collect()}
    want = {}
    for g in ("hot", "cold"):
        for pos, (_, _, i) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[(g, i)] = pos
    assert got == want
