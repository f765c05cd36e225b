"""Operators checked against brute-force versions on small inputs built here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

import pytest

from martlet.operators.components import connected_components
from martlet.operators.latest import latest_per_key
from martlet.operators.running import hour_chunk, previous_value, running_max, running_total


def _events(n=400, members=("A", "B", "HOT"), seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        m = "HOT" if rnd.random() < 0.6 else rnd.choice(members)
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        rows.append((i, m, ts, rnd.choice([None, 1, 2, 5, -3])))
    return rows


def test_running_total_equals_plain_prefix_sums(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id BIGINT, m STRING, ts TIMESTAMP_NTZ, p INT")
    got = running_total(df, ["m"], ["ts", "id"], F.coalesce("p", F.lit(0)), "run", hour_chunk("ts"))
    got = {r.id: r.run for r in got.collect()}
    expect = {}
    for m, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        total = 0
        for r in group:
            total += r[3] or 0
            expect[r[0]] = total
    assert got == expect


def test_previous_value_and_running_max(spark):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, "id BIGINT, m STRING, ts TIMESTAMP_NTZ, p INT")
    prev = previous_value(df, ["m"], ["ts", "id"], "ts", "prev", hour_chunk("ts"))
    mx = running_max(df, ["m"], ["ts", "id"], F.col("p"), "mx", hour_chunk("ts"))
    got_prev = {r.id: r.prev for r in prev.collect()}
    got_max = {r.id: r.mx for r in mx.collect()}
    for m, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        last, best = None, None
        for r in group:
            assert got_prev[r[0]] == last
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
            assert got_max[r[0]] == best
            last = r[2]


def test_latest_per_key_collapses_copies(spark):
    rows = [(1, "a", dt.date(2024, 1, 1)), (1, "b", dt.date(2024, 1, 3)), (1, "b", dt.date(2024, 1, 3)), (2, None, dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "id BIGINT, v STRING, d DATE")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], "d").collect())
    assert got == [(1, "b", dt.date(2024, 1, 3)), (2, None, dt.date(2024, 1, 2))]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(40, 70)]  # a long chain
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "u STRING, v STRING")
    got = {r.node: r.component for r in connected_components(df).collect()}
    touched = {n for e in edges for n in e if e[0] != e[1]}
    members = {}
    for n in touched:
        members.setdefault(find(n), []).append(n)
    expect = {n: min(group) for group in members.values() for n in group}
    assert got == expect


def test_unfinished_components_are_an_error(spark):
    chain = spark.range(40).selectExpr("id AS u", "id + 1 AS v")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=2)
    assert {r.component for r in connected_components(chain).collect()} == {0}
