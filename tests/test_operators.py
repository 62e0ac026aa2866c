"""Library operators checked against brute-force Python on small rows built here.

Each input mixes in odd rows: null keys, null timestamps, exact repeats,
tied sort keys and one key holding most rows.
"""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripsight.operators import  metrics


def _history_rows():
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    for i in range(120):  # one heavy customer with rows spread over a few hours, many in the same hour
        ts = base + dt.timedelta(minutes=rng.randrange(0, 300))
        rows.append(("HEAVY", ts, f"B{i:04d}", rng.random() < 0.6, rng.random() < 0.2))
    for c in range(10):
        for j in range(rng.randrange(1, 5)):
            ts = base + dt.timedelta(days=rng.randrange(0, 40), minutes=rng.randrange(0, 60))
            rows.append((f"C{c}", ts, f"X{c}{j}", rng.random() < 0.5, False))
    rows += [
        ("HEAVY", None, "N001", True, False),   # no timestamp: ordered last
        ("HEAVY", None, "N000", False, True),
        ("HEAVY", base, None, True, False),    # no tiebreak id
        (None, base, "Z1", True, False),       # no customer: zero history
        ("C1", base, "DUP", True, False),      # exact repeat
        ("C1", base, "DUP", True, False),
    ]
    return rows


def _brute_history(rows):
    def order(r):
        ts, bid = r[1], r[2]
        return (ts is None, ts or dt.datetime.min, bid is None, bid or "")
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        done = canc = 0
        for n, r in enumerate(sorted(group, key=order)):
            if key is None:
                out.append((*r, 0, 0, 0))
                continue
            out.append((*r, n, done, canc))
            done += bool(r[3])
            canc += bool(r[4])
    return out


def _scored_rows():
    rng = random.Random(11)
    rows = []
    for model in ("a", "b"):
        for _ in range(200):
            y = int(rng.random() < 0.4)
            s = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2))), 1)  # coarse: many ties
            rows.append((model, s, y, int(s >= 0.5)))
    return rows


def _brute_auc_ap(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    auc = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    ap = 0.0
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y == 0)
        new_pos = sum(1 for s, y in pairs if s == t and y == 1)
        ap += new_pos * tp / (tp + fp)
    return auc, ap / len(pos)


def test_equal_width_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    xs = [float(v) for v in rng.gamma(2.0, 3.0, 500)] + [None, None]
    ys = [7.0] * 502  # a constant column puts every value in the first bin
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    h = metrics.equal_width_histogram(df, {"x": 12, "y": 4}, first_bin=1)
    got = {(r["measure"], r["bin"]): r["count"] for r in h.collect()}
    vals = np.array([v for v in xs if v is not None])
    edges = np.linspace(vals.min(), vals.max(), 13)
    want, _ = np.histogram(vals, bins=edges)  # numpy closes the last bin on the right, as here
    assert [got[("x", b)] for b in range(1, 13)] == list(want)
    assert [got[("y", b)] for b in range(1, 5)] == [502, 0, 0, 0]


def test_top_n_is_a_total_order(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1), ("e", 5)], "k string, v int")
    top = metrics.top_n(df.repartition(3), [F.col("v").desc(), F.col("k").asc()], 3)
    assert [(r["rank"], r["k"]) for r in top.orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_time_slot_lookup_matches_slot_table(spark):
    from tripsight import schema as S
    from tripsight.functions import expressions as E
    hours = [(h,) for h in range(-1, 25)] + [(None,)]
    df = spark.createDataFrame(hours, "h int")
    got = {r["h"]: r["slot"] for r in df.select("h", E.time_slot("h").alias("slot")).collect()}
    for (h,) in hours:
        want = next((n for n, lo, hi in S.TIME_SLOTS if h is not None and lo <= h <= hi), None)
        assert got[h] == want, h


def test_slot_order_and_code(spark):
    from tripsight import schema as S
    from tripsight.functions import expressions as E
    rows = [(n,) for n in S.SLOT_NAMES] + [("Noon",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", E.slot_order("s").alias("o"), E.slot_code("s").alias("c")).collect()
    want = {n: i for i, n in enumerate(S.SLOT_NAMES, start=1)}
    for r in got:
        assert r["o"] == want.get(r["s"])
        assert r["c"] == want.get(r["s"], 0) - 1
