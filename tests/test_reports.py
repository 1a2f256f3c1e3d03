"""Open-ended reports: grain, totals and brute-force agreement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import duck, sf_root
from sublife.plans import reports, subscriber360
from sublife.sources.tables import Tables


def test_subscriber_360_one_row_per_live_line(spark):
    root = sf_root("sf0.01")
    t = Tables(spark, root)
    wide = subscriber360.subscriber_360(t, dt.date(2024, 1, 20))
    want = duck(root).execute("""SELECT count(DISTINCT subscriber_id) FROM subscriber_snapshot
        WHERE period = 202401 AND service = 'Prepaid' AND movement <> 'DESCONEXION'""").fetchone()[0]
    assert wide.count() == want == wide.select("subscriber_id").distinct().count()
    bad = wide.where((F.col("days_inactive") < 0) | (F.col("days_inactive") > 999)).count()
    assert bad == 0
    assert {r[0] for r in wide.select("treatment_group").distinct().collect()} <= {"CONTROL", "TRATAMIENTO"}


def test_churn_geography_traffic_matches_brute_force(spark):
    root = sf_root("sf0.01")
    t = Tables(spark, root)
    geo = reports.churn_geography(t.subscriber_snapshot, t.data_daily, t.customers, 202308, 8)
    got = geo.agg(F.sum("mb")).first()[0] or 0.0
    want = duck(root).execute("""
        SELECT coalesce(sum(total_bytes), 0) / 1048576 FROM data_daily
        WHERE day BETWEEN DATE '2023-08-31' - INTERVAL 55 DAY AND DATE '2023-08-31'
          AND subscriber_id IN (SELECT subscriber_id FROM subscriber_snapshot
                                WHERE period = 202308 AND service = 'Prepaid' AND movement = 'DESCONEXION')""").fetchone()[0]
    assert abs(got - want) < 1e-6
