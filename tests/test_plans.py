"""Physical plans: no Cartesian products, nested-loop joins or Python UDFs; filters reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import sf_root
from sublife.plans import topups
from sublife.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cycle_query_prunes_topups_at_the_scan(spark):
    t = Tables(spark, sf_root("sf0.001"))
    plan = _plan(topups.topup_cycle_lines(t.subscriber_snapshot, t.quality_scores, t.topups, dt.date(2024, 1, 20)))
    scans = [line for line in plan.split("\n") if "topups.parquet" in line or "FileScan" in line]
    assert any("PushedFilters" in s and "period" in s for s in scans)
    topup_scan = [s for s in scans if "topup_id" in s]
    assert topup_scan and all("channel" not in s.split("ReadSchema")[-1] for s in topup_scan)


def test_stacked_features_have_no_pairwise_joins(spark):
    t = Tables(spark, sf_root("sf0.001"))
    plan = _plan(topups.topup_feature_table(t, [dt.date(2024, 1, 10), dt.date(2024, 1, 20)]))
    for op in FORBIDDEN:
        assert op not in plan
