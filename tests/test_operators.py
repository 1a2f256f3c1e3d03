"""Reusable operators and column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import sf_root
from sublife.functions.calendar import add_periods, days_between, month_key, period_end, shift_period_col
from sublife.functions.numeric import (argmax_label, balance_band, band, bround_pct, remaining_band,
                                       safe_pct)
from sublife.functions.text import clean_msisdn, digits_msisdn, standard_carrier
from sublife.operators.joins import asof_forward, day_bucket_join, exclude, interval_join, keep_members
from sublife.operators.rows import (classify, dedupe, fill_missing, members, normalize_id, recode,
                                    recode_top, sample_rows, stack)
from sublife.operators.windows import assign_batches, latest, nth, ordinal
from sublife.sources.tables import columns, preview, query, read_table


def test_period_arithmetic_crosses_year_end():
    assert add_periods(202312, 1) == 202401
    assert add_periods(202401, -1) == 202312
    assert add_periods(202301, -13) == 202112
    assert period_end(202402) == dt.date(2024, 2, 29)


def test_period_columns(spark):
    df = spark.createDataFrame([(202312,), (202401,)], "p int")
    got = [r[0] for r in df.select(shift_period_col("p", 1)).collect()]
    assert got == [202401, 202402]
    d = spark.createDataFrame([(dt.date(2024, 1, 31),)], "d date")
    assert d.select(month_key("d")).first()[0] == 202401


def test_fractional_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(days_between("a", "b")).first()[0] == pytest.approx(1.5)


def test_carrier_standard_ignores_case_accents_spaces_and_suffixes(spark):
    raw = ["orbe ", "ORBE COMUNICACIONES", "Orbe", "HALO MÓVIL", "Halo Movil", "PUNTOCEL",
           "PUNTO CEL", "ALTO CEL", "otra cosa", None]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(standard_carrier("raw")).collect()]
    assert got == ["ORBE", "ORBE", "ORBE", "HALO MOVIL", "HALO MOVIL", "PUNTO CEL", "PUNTO CEL",
                   "ALTO", "OTRO", None]


def test_msisdn_prefix_only_on_twelve_digits(spark):
    df = spark.createDataFrame([("573001234567",), (" 3001234567 ",), ("5730012345",), ("+57 300 123 4567",)],
                               "m string")
    assert [r[0] for r in df.select(clean_msisdn("m")).collect()][:3] == ["3001234567", "3001234567", "5730012345"]
    assert df.select(digits_msisdn("m")).collect()[3][0] == "3001234567"


def test_bands_and_ratios(spark):
    df = spark.createDataFrame([(v,) for v in [None, 4999.0, 5000.0, 19999.0, 20000.0]], "v double")
    got = [r[0] for r in df.select(band("v", [5000, 10000, 15000, 20000],
                                        ["5000-10000", "10000-15000", "15000-20000", ">=20000"],
                                        below="<5000")).collect()]
    assert got == [None, "<5000", "5000-10000", "15000-20000", ">=20000"]
    z = spark.createDataFrame([(1, 0), (1, 4)], "x int, y int")
    assert [r[0] for r in z.select(safe_pct("x", "y")).collect()] == [0.0, 25.0]


def test_remaining_share_bands(spark):
    rows = [(-1000.0, 1000.0), (-1000.0, 960.0), (-1000.0, 500.0), (-1000.0, 0.0), (-1000.0, 5.0)]
    df = spark.createDataFrame(rows, "b double, c double").select(
        F.col("b").cast("decimal(18,2)").alias("b"), F.col("c").cast("decimal(18,2)").alias("c"))
    got = [r[0] for r in df.select(remaining_band("b", "c")).collect()]
    assert got == ["100%", "95-100%", "50-95%", "0%", "0-1%"]
    sizes = spark.createDataFrame([(-500.0,), (-1000.0,), (-7000.0,), (-20000.0,), (0.0,), (10.0,)], "a double")
    assert [r[0] for r in sizes.select(balance_band("a")).collect()] == [
        "(0-1000]", "(0-1000]", "(5000-10000]", ">10000", None, None]


def test_argmax_label_floor_and_ties(spark):
    df = spark.createDataFrame([(0.19, 0.1), (0.20, 0.1), (0.3, 0.3), (None, None)], "a double, b double")
    lab = argmax_label([("A", F.col("a")), ("B", F.col("b"))], 0.2, "OWN")
    assert [r[0] for r in df.select(lab).collect()] == ["OWN", "A", "A", "OWN"]


def test_probability_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (0.5,)], "p double")
    assert [r[0] for r in df.select(bround_pct("p")).collect()] == [12, 14, 50]


def test_latest_breaks_ties_and_is_partition_independent(spark):
    rows = [(1, 10, 5, "a"), (1, 10, 7, "b"), (1, 9, 99, "c"), (2, None, 1, "d"), (2, 3, 0, "e")]
    df = spark.createDataFrame(rows, "k int, t int, tie int, v string")
    for parts in (1, 3):
        got = {r["k"]: r["v"] for r in latest(df.repartition(parts), "k", ["t", "tie"], ["v"]).collect()}
        assert got == {1: "b", 2: "e"}
    first = {r["k"]: r["v"] for r in latest(df, "k", ["t", "tie"], ["v"], earliest=True).collect()}
    assert first == {1: "c", 2: "d"}


def test_ordinal_and_nth(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 5)], "k int, t int")
    got = sorted((r["k"], r["t"]) for r in nth(df, ["k"], [F.col("t")], [2]).collect())
    assert got == [(1, 2)]
    assert ordinal(df, ["k"], [F.desc("t")]).where("k = 1 AND rank = 1").first()["t"] == 3


@pytest.mark.parametrize("parts", [1, 4])
def test_assign_batches_consecutive(spark, parts):
    n, size = 23, 5
    df = spark.createDataFrame([(i % 7, i) for i in range(n)], "c int, s int").repartition(parts)
    out = sorted((r["c"], r["s"], r["row_no"], r["batch"]) for r in assign_batches(df, ["c", "s"], size).collect())
    assert [r[2] for r in out] == list(range(1, n + 1))
    assert [r[3] for r in out] == [1 + (i // size) for i in range(n)]
    capped = assign_batches(df, ["c", "s"], size, max_batches=2).agg(F.max("batch")).first()[0]
    assert capped == 2


def test_assign_batches_boundary_rows(spark):
    df = spark.range(1, 90002).select(F.col("id").alias("k"))
    out = assign_batches(df, ["k"], 90000).where(F.col("k").isin(90000, 90001)).orderBy("k").collect()
    assert [r["batch"] for r in out] == [1, 2]


def test_rules_and_lookups(spark):
    df = spark.createDataFrame([("PLAN XS",), ("PLAN L",), (None,)], "n string")
    lab = classify([(F.col("n").like("%XS%"), "XS"), (F.col("n").like("%L%"), "L")], "OTRO")
    assert [r[0] for r in df.select(lab).collect()] == ["XS", "L", "OTRO"]
    codes = spark.createDataFrame([("1",), ("9",)], "c string")
    assert [r[0] for r in codes.select(recode("c", {"1": "uno"}, "otro")).collect()] == ["uno", "otro"]
    vals = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", "b", "c", None]], "v string")
    top = [r["v"] for r in recode_top(vals, "v", 2).collect()]
    assert sorted(top, key=str) == sorted(["a", "a", "a", "b", "b", "OTROS", None], key=str)


def test_cleaning(spark):
    ids = spark.createDataFrame([("123",), ("123.0",), (" 45 ",), ("x1",), (None,)], "i string")
    assert [r[0] for r in ids.select(normalize_id("i")).collect()] == [123, 123, 45, None, None]
    df = spark.createDataFrame([(1, float("inf")), (2, None), (3, 2.0)], "k int, v double")
    assert [r["v"] for r in fill_missing(df, {"v": 0.0}).orderBy("k").collect()] == [0.0, 0.0, 2.0]
    dup = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "k int, v int")
    assert dedupe(dup).count() == 2
    assert dedupe(dup, ["k"], ["v"]).first()["v"] == 2


def test_sampling_is_seeded(spark):
    df = spark.range(100).select(F.col("id").alias("k"))
    a = {r["k"] for r in sample_rows(df.repartition(3), 10, 7, ["k"]).collect()}
    b = {r["k"] for r in sample_rows(df.repartition(5), 10, 7, ["k"]).collect()}
    c = {r["k"] for r in sample_rows(df, 10, 8, ["k"]).collect()}
    assert a == b and len(a) == 10 and a != c


def test_members_and_stack(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (4, None)], "a long, b long")
    assert sorted(r[0] for r in members(pairs, ["a", "b"]).collect()) == [1, 2, 3, 4]
    s = stack(spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2, "y")], "x int, y string"))
    assert s.count() == 2 and s.columns == ["x", "y"]


def test_semi_anti_and_interval_joins(spark):
    a = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 5))], "k int, d date")
    ev = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 6)), (1, dt.date(2024, 1, 7)),
                                (2, dt.date(2024, 1, 4))], "k int, e date")
    j = day_bucket_join(a, ev, "k", "d", F.col("e"), 5)
    assert sorted((r["k"], str(r["e"])) for r in j.collect()) == [(1, "2024-01-01"), (1, "2024-01-06")]
    brute = interval_join(a, ev, "k", F.col("d"), F.date_add("d", 5), "e")
    assert brute.count() == j.count()
    assert keep_members(a, ev.where("k = 2"), "k").count() == 1
    assert exclude(a, ev.where("k = 2"), on="k").first()["k"] == 1


def test_asof_forward_matches_brute_force(spark):
    anchors = spark.createDataFrame([(1, 5), (1, 10), (2, 1), (3, 1)], "k int, t int")
    events = spark.createDataFrame([(1, 5, 1, "a"), (1, 7, 0, "b"), (1, 7, -1, "c"), (2, 0, 0, "d")],
                                   "k int, et int, id int, v string")
    got = {(r["k"], r["t"]): r["v"] for r in
           asof_forward(anchors, events, "k", "t", "et", ["id"], ["v"]).collect()}
    assert got == {(1, 5): "a", (1, 10): None, (2, 1): None, (3, 1): None}
    later = asof_forward(spark.createDataFrame([(1, 6)], "k int, t int"), events, "k", "t", "et", ["id"], ["v"])
    assert later.first()["v"] == "c"


def test_sql_over_the_tables(spark):
    root = sf_root("sf0.001")
    found = query(spark, "SELECT period, count(*) AS n FROM subscriber_snapshot WHERE service = :service GROUP BY period",
                  root, ["subscriber_snapshot"], service="Postpaid")
    want = read_table(spark, root, "subscriber_snapshot").where("service = 'Postpaid'")
    assert {r.period: r.n for r in found.collect()} == {r.period: r["count"] for r in want.groupBy("period").count().collect()}
    assert preview(spark, root, "sellers", 3).count() == 3
    assert [c for c, _ in columns(spark, root, "sellers")] == read_table(spark, root, "sellers").columns
