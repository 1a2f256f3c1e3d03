"""Stored series, running totals and reports against recomputation and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import make
from helpers import sf_root
from sublife.operators.joins import interval_sums
from sublife.plans import activity, movements, profiles, topup_models
from sublife.sources.published import published
from sublife.sources.tables import Tables

START = dt.date(2024, 1, 1)


def traffic(rng, day, n=6):
    return [{"subscriber_id": rng.randrange(5), "service": rng.choice(["Prepaid", "Postpaid"]), "day": day,
             "total_bytes": rng.choice([0, 1048576, 5 * 1048576]), "own_4g": 0} for _ in range(n)]


def plain_series(rows, calls):
    """Each window counted on its own, from all rows at once."""
    active = {(r["service"], r["day"], r["subscriber_id"]) for r in rows if r["total_bytes"] > 0}
    active |= {(r["service"], r["day"], r["subscriber_id"]) for r in calls if r["calls"] > 0}
    days = [d for _, d, _ in active]
    out = {}
    for service in {s for s, _, _ in active}:
        day = min(days)
        while day <= max(days):
            def lines(n):
                return len({i for s, d, i in active if s == service and 0 <= (day - d).days < n})
            mb = sum(r["total_bytes"] for r in rows if r["service"] == service and 0 <= (day - r["day"]).days < 30) / 1048576
            out[day, service] = (lines(1), lines(7), lines(30), mb)
            day += dt.timedelta(days=1)
    return out


def test_series_built_day_by_day_equals_one_built_at_once(spark, tmp_path):
    rng = random.Random(11)
    rows, calls = [], [{"subscriber_id": 9, "service": "Postpaid", "day": START + dt.timedelta(days=2), "direction": "SALIENTE",
                        "calls": 1, "duration": 1.0, "normal_calls": 1, "failed_calls": 0}]
    for step in range(9):
        day = START + dt.timedelta(days=step if step < 5 else step + 40)  # a gap of silent days
        rows += traffic(rng, day)
        if step == 4:
            rows += traffic(rng, START - dt.timedelta(days=3))  # late rows from before the series
        if step == 7:
            rows += traffic(rng, START + dt.timedelta(days=1)) + rows[:1]
        got = activity.update_active_base(make(spark, "data_daily", rows), make(spark, "voice_daily", calls if step > 3 else []),
                                          str(tmp_path / "series"))
    found = {(r.day, r.service): tuple(r[2:]) for r in got.collect()}
    assert found == plain_series(rows, calls)


def test_unchanged_days_are_not_written_again(spark, tmp_path):
    rows = traffic(random.Random(1), START) + traffic(random.Random(2), START + dt.timedelta(days=1))
    path = tmp_path / "series"
    voice = make(spark, "voice_daily", [])
    activity.update_active_base(make(spark, "data_daily", rows), voice, str(path))
    rows += traffic(random.Random(3), START + dt.timedelta(days=2))
    activity.update_active_base(make(spark, "data_daily", rows), voice, str(path))
    written = [{r.day for r in spark.read.parquet(folder).select("day").distinct().collect()}
               for _, folder in sorted(published(str(path / "days")).items())]
    assert written == [{START, START + dt.timedelta(days=1)}, {START + dt.timedelta(days=2)}]


def test_interval_sums_with_one_busy_line(spark):
    rng = random.Random(5)
    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 20), microseconds=rng.choice([0, 1]))
    events = [(1 if i % 3 else rng.randrange(6), moment(), rng.randrange(100)) for i in range(900)]
    anchors = list({(1 if i % 3 else rng.randrange(8), moment()) for i in range(60)})
    windows = {"w": (F.col("at") - F.expr("INTERVAL 2 DAY"), F.col("at")), "x": (F.col("at"), F.col("at") + F.expr("INTERVAL 36 HOUR"))}
    rows = interval_sums(spark.createDataFrame(anchors, "k long, at timestamp_ntz"),
                         spark.createDataFrame(events, "k long, t timestamp_ntz, v long"), "k", "t", windows, ["v"]).collect()
    def total(key, lo, hi):
        return sum(v for k, t, v in events if k == key and lo <= t < hi)
    want = {(k, t): (total(k, t - dt.timedelta(days=2), t), total(k, t, t + dt.timedelta(hours=36))) for k, t in anchors}
    assert {(r.k, r.at): (r.w_v or 0, r.x_v or 0) for r in rows} == want


def test_every_dimension_of_the_movement_report_has_all_lines(spark):
    rows = movements.movement_report_job(spark, sf_root("odd")).collect()
    sums = defaultdict(int)
    for r in rows:
        sums[r.movement_type, r.dimension] += r.lines
    assert {d for _, d in sums} == {"tenure", "origin", "destination", "activation_day", "movement_day", "region", "channel", "quality"}
    assert all(n == sums[kind, "tenure"] for (kind, _), n in sums.items())


def test_reconciliation_adds_up_and_repeats_change_nothing(spark):
    snapshot = Tables(spark, sf_root("odd")).subscriber_snapshot
    rows = sorted(map(tuple, movements.base_reconciliation(snapshot).collect()))
    assert rows and all(opening + joined - left == closing for _, _, opening, joined, _, left, _, closing in rows)
    assert rows == sorted(map(tuple, movements.base_reconciliation(snapshot.union(snapshot)).collect()))


def test_bundle_mix_sums_to_the_backtest(spark, tmp_path):
    t = Tables(spark, sf_root("sf0.01"))
    scores = (t.bundles.select("subscriber_id").distinct().limit(400)
              .select("subscriber_id", F.explode(F.array(F.lit(dt.date(2024, 2, 1)), F.lit(dt.date(2024, 2, 3)))).alias("score_date"),
                      F.lit("v1").alias("model_version"), (F.col("subscriber_id") % 2).cast("int").alias("prediction"),
                      F.lit(1000).cast("decimal(18,2)").alias("last_amount")))
    tested = topup_models.backtest(scores, t.topups, t.bundles)
    cells = ["score_date", "cell"]
    want = {tuple(r[:2]): tuple(r[2:]) for r in tested.groupBy(*cells).agg(F.sum("bundles_n"), F.sum("bundles_value")).collect() if r[2]}
    mix = topup_models.bundle_mix(tested, t.bundles)
    got = {tuple(r[:2]): tuple(r[2:]) for r in mix.groupBy(*cells).agg(F.sum("purchases"), F.sum("value")).collect()}
    assert got == want and len(got) > 2
    assert mix.where("buyers > purchases OR buyers < 1").isEmpty()


@pytest.mark.parametrize("number, kind", [("300", "GROSS NUEVO"), ("100", "GROSS PORTABILIDAD")])
def test_origin_follows_the_number_that_the_line_has_now(spark, number, kind):
    # The line was won twice under different numbers, and changed its number within the month.
    row = {"subscriber_id": 1, "service": "Postpaid", "status": "Active", "customer_key": 1, "seller_key": 1, "plan_key": 1,
           "activated_at": "2022-05-05 10:00:00", "movement": "PERMANECE", "movement_type": "PERMANECE", "period": 202401}
    won = {**row, "movement": "ACTIVACION", "period": 202301, "movement_day": "2023-01-05"}
    rows = [{**row, "msisdn": "200" if number == "100" else "100", "movement_day": "2024-01-10"},
            {**row, "msisdn": number, "movement_day": "2024-01-31"},
            {**won, "msisdn": "100", "movement_type": "GROSS PORTABILIDAD", "activated_at": "2023-01-05 09:00:00"},
            {**won, "msisdn": "300", "movement_type": "GROSS NUEVO", "activated_at": "2023-01-05 08:00:00"}]
    found = profiles.activation_origin(make(spark, "subscriber_snapshot", rows), dt.date(2024, 1, 20)).collect()
    assert [r.activation_type for r in found] == [kind]
