"""Stored models and scores stay apart per warehouse; late records count in full."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import make
from helpers import sf_root
from sublife.plans import topup_models
from sublife.plans.churn_tables import postpaid_churn_table_job
from sublife.plans.reports import spend_before_exit
from sublife.plans.topups import topup_feature_table
from sublife.sources.tables import Tables


def test_backfill_of_two_warehouses_in_one_folder(spark, tmp_path):
    day = topup_models.SCORING_DAY
    shared = {"out_dir": str(tmp_path / "shared"), "models_dir": str(tmp_path / "models")}
    sizes = []
    for sf in ("sf0.001", "sf0.01"):
        t = Tables(spark, sf_root(sf))
        got = topup_models.scoring_backfill(t, day, day, "v1", **shared)
        assert got.count() == topup_feature_table(t, [day], labelled=False).count()
        sizes.append(got.count())
        assert topup_models.scoring_backfill(t, day, dt.date(2024, 1, 1), "v1", **shared).count() == 0
    assert sizes[0] < sizes[1]
    with pytest.raises(ValueError, match="no top-up model 'v9'"):
        topup_models.topup_daily_scoring_job(spark, sf_root("sf0.01"), day, "v9", **shared)
    bins = topup_models.topup_probability_histogram_job(spark, sf_root("sf0.01"), **shared).toPandas()
    back = topup_models.topup_backtest_job(spark, sf_root("sf0.01"), **shared).groupBy("cell").count().collect()
    assert bins.groupby("cell")["count"].sum().to_dict() == {r["cell"]: r["count"] for r in back}
    errors = topup_models.topup_error_profile_job(spark, sf_root("sf0.01"), **shared).collect()
    assert {r["cell"]: r["rows"] for r in errors} == {r["cell"]: r["count"] for r in back}


def test_spend_before_exits_recorded_early_and_late(spark):
    # Made-up lines: one leaves six months before the month that records it, one three months after.
    exits = {1: "2022-11-20T00:00:00", 2: "2023-08-10T00:00:00"}
    snapshot = make(spark, "subscriber_snapshot", [
        {"period": 202305, "subscriber_id": i, "service": "Prepaid", "movement": "DESCONEXION",
         "movement_type": "CHURN PORTABILIDAD", "deactivated_at": at} for i, at in exits.items()])
    topups = make(spark, "topups", [
        {"topup_id": i, "subscriber_id": i, "service": "Prepaid", "topup_at": at.replace("20T", "05T")
         .replace("10T", "05T"), "amount": 10 * i} for i, at in exits.items()])
    out = spend_before_exit(snapshot, topups, make(spark, "bundles", []), make(spark, "quality_scores", []), 202305)
    assert {r["subscriber_id"]: r["topups_n"] for r in out.collect()} == {1: 1, 2: 1}


def test_postpaid_churn_table_has_one_row_per_line(spark, tmp_path):
    out = postpaid_churn_table_job(spark, sf_root("sf0.01"), out_dir=str(tmp_path))
    assert out.count() == out.select("subscriber_id").distinct().count() > 0
    risky = Tables(spark, sf_root("sf0.01")).line_records.where("kind = 'RIESGO'").groupBy("subscriber_id").agg(
        F.min("high_risk").alias("always")).where("always = 1")
    assert out.join(risky, "subscriber_id").count() == 0
