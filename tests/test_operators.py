"""Scalar rules against Python's own, and generic operators against brute force."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import parse_money
from tillroll.functions.temporal import calendar_columns, parse_timestamp
from tillroll.functions.text import strip, title_case
from tillroll.operators.graph import connected_components
from tillroll.operators.keys import sequence_keys
from tillroll.operators.quantiles import exact_median

TEXT = st.text(alphabet=st.sampled_from(list("aZ é_-'1 \t 　Çd")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_and_title_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", strip("s").alias("a"), title_case("s").alias("b")).collect()
    for r in got:
        assert r.a == r.s.strip()
        assert r.b == r.s.strip().title()


def test_timestamp_text(spark):
    cases = {"2021-01-01 10:00:00": dt.datetime(2021, 1, 1, 10), "2021-01-01T10:00:00": dt.datetime(2021, 1, 1, 10),
             " 2021-02-28 ": dt.datetime(2021, 2, 28), "2021-02-30 10:00:00": None,
             "0000-00-00 00:00:00": None, "31/12/2022 10:00": None, "tbd": None,
             "2O22-13-45 25:61:00": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.p for r in df.select("s", parse_timestamp("s").alias("p")).collect()}
    assert got == cases


def test_money_text(spark):
    cases = {"58.9": "58.90", "12.345": "12.35", "-12.345": "-12.35", " 7 ": "7.00", "1e5": None,
             "abc": None, "1000000000000": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (None if r.v is None else str(r.v)) for r in df.select("s", parse_money("s").alias("v")).collect()}
    assert got == cases


def test_calendar_matches_datetime(spark):
    days = [dt.date(2016, 12, 26) + dt.timedelta(days=i) for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = calendar_columns("d")
    for r in df.select("d", *[v.alias(k) for k, v in cols.items()]).collect():
        d = r.d
        assert r.date_key == int(d.strftime("%Y%m%d"))
        assert r.week_of_year == d.isocalendar()[1]
        assert r.day_of_week_number == d.isoweekday()
        assert r.day_of_week_name == d.strftime("%A") and r.month_name == d.strftime("%B")
        assert r.year_number == d.year and r.quarter_number == (d.month - 1) // 3 + 1


def test_sequence_keys_gap_free_in_order(spark):
    ids = [f"k{i}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(7)
    keyed = sequence_keys(df, "key", ["id"]).collect()
    assert sorted(r.key for r in keyed) == list(range(1, 501))
    assert [r.id for r in sorted(keyed, key=lambda r: r.key)] == sorted(ids)


def test_sequence_keys_follow_the_order_before_a_lookup(spark):
    names = spark.createDataFrame([(i, f"n{i % 7}") for i in range(40)], "id long, name string")
    places = spark.createDataFrame([(f"n{i}", i) for i in range(5)], "name string, place long")
    keyed = sequence_keys(names.repartition(5), "key", ["id"], complete=lambda rows: rows.join(places, "name", "left"))
    assert sorted(map(tuple, keyed.select("key", "id", "place").collect())) == [
        (i + 1, i, i % 7 if i % 7 < 5 else None) for i in range(40)]


def test_sequence_keys_tell_identical_rows_apart(spark):
    df = spark.createDataFrame([("x",)] * 50 + [("y",)] * 30, "v string").repartition(5)
    assert sorted(r.k for r in sequence_keys(df, "k").collect()) == list(range(1, 81))


def _components_by_hand(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_against_union_find(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 40)]          # a long chain
    edges += [("m1", "m2"), ("m3", "m2"), ("z9", "m1"), ("q", "q")]          # a star and a self-loop
    edges += [(f"s{i}", f"s{(i * 7) % 13}") for i in range(13)]              # cycles
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    expected = _components_by_hand([e for e in edges if e[0] != e[1]], nodes)
    assert got == expected


def test_exact_median_against_statistics(spark):
    data = [("a", float(v)) for v in [5, 1, 4, 2]] + [("b", float(v)) for v in [9, 3, 7]] + [("c", 2.5)]
    df = spark.createDataFrame(data, "g string, v double").repartition(3)
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {g: statistics.median([v for k, v in data if k == g]) for g in "abc"}


def test_no_python_udf_in_warehouse_plan(spark, sf_small):
    from tillroll.plans.warehouse import StarSchema

    s = StarSchema.from_raw(spark, sf_small)
    plan = s.fact_orders_source_grain._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
