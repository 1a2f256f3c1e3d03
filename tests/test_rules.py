"""Business rules of the top-up, porting and postpaid blocks on hand-made rows.

All lines, numbers, dealers and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import make
from sublife.plans import postpaid, quality, reports, topups

D = dt.date(2024, 1, 20)


def _snap(i, **kw):
    row = dict(period=202401, subscriber_id=i, msisdn=str(3000000000 + i), service="Prepaid", status="Active",
               movement="PERMANECE", movement_type="PERMANECE", movement_day="2024-01-31",
               activated_at="2023-01-01 10:00:00", customer_key=7, seller_key=1, plan_key=2000,
               revenue=0, sim="s")
    row.update(kw)
    return row


def _score(i, day, pred, **kw):
    row = dict(subscriber_id=i, period=202312, score_date=day, prediction=pred, probability=10,
               activation_day="2023-12-01", seller_key=1, channel="c", subchannel="s", dealer="d")
    row.update(kw)
    return row


def test_eligibility_uses_latest_score_only(spark):
    snap = make(spark, "subscriber_snapshot", [_snap(1), _snap(2), _snap(3), _snap(4), _snap(5, status="Suspended")])
    q = make(spark, "quality_scores", [
        _score(1, "2023-12-01", 1), _score(1, "2024-01-02", 0),      # later good score counts
        _score(2, "2023-12-01", 0), _score(2, "2024-01-02", 1),      # later bad score excludes
        _score(4, "2024-01-02", 0), _score(4, "2024-01-02", 1),      # tie on the day: not all good
        _score(5, "2024-01-02", 0), _score(3, "2024-01-25", 0)])     # suspended; scored after D
    got = {r["subscriber_id"] for r in quality.eligible_prepaid_base(snap, q, D).collect()}
    assert got == {1}


def test_cycle_days_and_label_window(spark):
    ages = {1: 0, 2: 4, 3: 5, 4: 10, 5: 35, 6: 40}
    snap = make(spark, "subscriber_snapshot", [_snap(i) for i in ages])
    q = make(spark, "quality_scores", [_score(i, "2024-01-01", 0) for i in ages])
    rows = []
    for i, age in ages.items():
        day = D - dt.timedelta(days=age)
        rows.append(dict(topup_id=i * 10, subscriber_id=i, service="Prepaid", period=int(day.strftime("%Y%m")),
                         topup_at=f"{day} 23:59:00", amount=-500 if i == 3 else 1000))
    future = [(3, 6), (4, 1), (5, 5)]
    for n, (i, off) in enumerate(future):
        day = D + dt.timedelta(days=off)
        rows.append(dict(topup_id=1000 + n, subscriber_id=i, service="Prepaid", period=202401,
                         topup_at=f"{day} 08:00:00", amount=1000))
    tp = make(spark, "topups", rows)
    cyc = topups.topup_cycle_lines(snap, q, tp, D)
    got = {r["subscriber_id"]: r["cycle"] for r in cyc.collect()}
    assert got == {3: 0, 4: 1, 5: 6}
    amounts = {r["subscriber_id"]: float(r["last_amount"]) for r in cyc.collect()}
    assert amounts[3] == -500.0
    lab = {r["subscriber_id"]: r["label"] for r in topups.topup_label(cyc, tp, D).collect()}
    assert lab == {3: 0, 4: 1, 5: 1}


def test_label_counts_only_days_one_to_five(spark):
    cyc = spark.createDataFrame([(1,), (2,), (3,), (4,)], "subscriber_id long")
    rows = [dict(topup_id=k, subscriber_id=i, service="Prepaid", period=202401,
                 topup_at=f"{D + dt.timedelta(days=off)} 12:00:00", amount=0)
            for k, (i, off) in enumerate([(1, 0), (2, 1), (3, 5), (4, 6)])]
    lab = {r["subscriber_id"]: r["label"] for r in topups.topup_label(cyc, make(spark, "topups", rows), D).collect()}
    assert lab == {1: 0, 2: 1, 3: 1, 4: 0}


def test_bundle_expiry_default_duration_and_catalogue(spark):
    base = spark.createDataFrame([(1,), (2,)], "subscriber_id long")
    products = make(spark, "products", [
        dict(product_key=1, kind="BUNDLE", code="B1", name="PAQ A", service="Prepaid", price=1, duration_days=None),
        dict(product_key=2, kind="BUNDLE", code="B2", name="PAQ B", service="Prepaid", price=1, duration_days=7)])
    bundles = make(spark, "bundles", [
        dict(bundle_id=1, subscriber_id=1, service="Prepaid", name="PAQ A", bought_at="2024-01-10 00:00:00", price=1),
        dict(bundle_id=2, subscriber_id=1, service="Prepaid", name="PAQ B ", bought_at="2024-01-12 00:00:00", price=1),
        dict(bundle_id=3, subscriber_id=2, service="Prepaid", name="paq b", bought_at="2024-01-12 00:00:00", price=1)])
    out = topups.bundle_expiry(base, bundles, products, D).collect()
    assert len(out) == 1 and out[0]["duration_days"] == 3 and out[0]["bundle_name"] == "PAQ A"
    assert out[0]["days_expired"] == 7


def test_usage_window_over_year_end(spark):
    d = dt.date(2024, 1, 2)
    base = spark.createDataFrame([(1,)], "subscriber_id long")
    voice = make(spark, "voice_daily", [
        dict(subscriber_id=1, service="Prepaid", day=str(day), direction="SALIENTE", calls=1, duration=60.0,
             normal_calls=1, failed_calls=0)
        for day in [dt.date(2023, 12, 27), dt.date(2023, 12, 28), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]])
    data = make(spark, "data_daily", [dict(subscriber_id=1, service="Prepaid", day="2023-12-28",
                                           total_bytes=3 * 1048576 // 2, own_4g=0)])
    r = topups.recent_usage(base, voice, data, d).first()
    assert (r["calls"], r["call_days"], r["mb"], r["data_days"]) == (2, 2, 2, 1)


def _port(i, msisdn, day, donor="ORBE", recipient="CUMBRE"):
    return dict(port_id=i, msisdn=msisdn, ported_at=f"{day} 00:00:00", donor=donor, recipient=recipient)


def test_ticket_classes(spark):
    def t(i, sub, kind, days_ago, topic=None):
        return dict(ticket_id=i, subscriber_id=sub, service="Postpaid",
                    created_at=f"{D - dt.timedelta(days=days_ago)} 10:00:00", kind=kind, topic=topic)
    tickets = make(spark, "tickets", [
        t(1, 1, "QUEJA", 5), t(2, 1, "Queja ", 40), t(3, 2, "QUEJA", 5, "PORTABILIDAD"), t(4, 2, "PETICIÓN", 6),
        t(5, 3, "CONSULTAS", 7, "LLAMADA TRANSFERIDA A OTRA ÁREA"), t(6, 4, "QUEJA", 0)])
    got = {r["subscriber_id"]: (r["ticket_class"], r["complaints_30d"], r["transferred_30d"])
           for r in postpaid.ticket_features(tickets, D).collect()}
    assert got == {1: ("REINCIDENTE", 1, 0), 2: ("RECURRENTE", 1, 0), 3: ("UNICO", 1, 1)}


def test_main_network_floor(spark):
    snap = make(spark, "subscriber_snapshot", [
        _snap(i, service="Postpaid", period=202401) for i in (1, 2, 3)])

    def row(i, total, allied):
        return dict(subscriber_id=i, service="Postpaid", day="2023-11-10", total_bytes=total, own_4g=0,
                    allied_3g=allied)
    data = make(spark, "data_daily", [row(1, 100, 19), row(2, 100, 20)])
    got = {r["subscriber_id"]: r["main_network"] for r in postpaid.main_network_history(snap, data, 202401).collect()}
    assert got == {1: "OWN 4G", 2: "ALLIED 3G", 3: "SIN TRAFICO"}


def test_dealer_without_activations_has_zero_ratio(spark):
    snap = make(spark, "subscriber_snapshot", [_snap(1, seller_key=5)])
    sellers = make(spark, "sellers", [dict(seller_key=5, channel="c", subchannel="s", dealer="D1")])
    r = reports.dealer_history(snap, sellers, 202401).first()
    assert r["churn_over_gross"] == 0.0 and r["gross_share"] == 0.0 and r["base_share"] == 100.0


def test_voice_only_line_gets_voice_day(spark):
    snap = make(spark, "subscriber_snapshot", [_snap(1, movement="ACTIVACION", movement_type="GROSS NUEVO",
                                                     period=202307)])
    voice = make(spark, "voice_daily", [dict(subscriber_id=1, service="Prepaid", day="2023-08-03",
                                             direction="SALIENTE", calls=2, duration=1.0, normal_calls=2,
                                             failed_calls=0)])
    data = make(spark, "data_daily", [])
    r = reports.last_activity(snap, data, voice, 202307).first()
    assert r["last_activity"] == dt.date(2023, 8, 3) and r["last_data_day"] is None


def test_repeated_rows_do_not_change_scorecards(spark):
    rows = [_snap(1, movement="DESCONEXION", movement_type="CHURN PORTABILIDAD"), _snap(2)]
    sellers = make(spark, "sellers", [dict(seller_key=1, channel="c", subchannel="s", dealer="D1")])
    once = reports.dealer_scorecard(make(spark, "subscriber_snapshot", rows), sellers, 202401).first()
    twice = reports.dealer_scorecard(make(spark, "subscriber_snapshot", rows + rows), sellers, 202401).first()
    assert once.asDict() == twice.asDict() and once["churn_pct"] == pytest.approx(50.0)
