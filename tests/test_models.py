"""Validation by date, feature ranking and model comparison on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import sf_root
from sublife.plans import churn_tables, topup_models, topups
from sublife.sources.tables import Tables


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_validation_counts_every_labelled_line(spark, models_dir):
    root = sf_root("sf0.01")
    rows = topup_models.topup_validation_by_date_job(spark, root, models_dir=models_dir).toPandas()
    assert set(rows["score_date"]) == set(topup_models.VALIDATION_DATES) and set(rows["model_version"]) == {"v1"}
    feats = topups.topup_feature_table(Tables(spark, root), topup_models.VALIDATION_DATES, labelled=True)
    want = {(r["score_date"], r["label"]): r["n"] for r in feats.groupBy("score_date", "label").agg(F.count("*").alias("n")).collect()}
    for r in rows.itertuples():
        assert r.tp + r.fn == r.support == want.get((r.score_date, r[rows.columns.get_loc("class") + 1]), 0)
        if r.tp:
            assert abs(r.precision - r.tp / (r.tp + r.fp)) < 1e-9 and abs(r.recall - r.tp / r.support) < 1e-9


def test_importances_are_ranked_and_sum_to_one(spark, models_dir):
    rows = topup_models.feature_importance_ranking_job(spark, sf_root("sf0.01"), models_dir=models_dir).collect()
    values = [r["importance"] for r in rows]
    assert {r["feature"] for r in rows} == set(topups.FEATURES)
    assert values == sorted(values, reverse=True) and abs(sum(values) - 1) < 1e-6


def test_leaderboard_ranks_every_model(spark):
    rows = churn_tables.portout_model_comparison_job(spark, sf_root("sf0.01"), folds=2).collect()
    scores = [r["auc_mean"] for r in rows]
    assert len({r["model"] for r in rows}) == len(rows) >= 5
    assert scores == sorted(scores, reverse=True) and all(0 <= s <= 1 for s in scores)


def test_churn_blocks_read_the_stored_base(spark):
    table = churn_tables.prepaid_churn_table(Tables(spark, sf_root("sf0.01")), 202308)
    files = table.inputFiles()
    assert any("topups" in f for f in files) and not any("subscriber_snapshot" in f for f in files)


@pytest.mark.parametrize("rows_a_task, parts", [(100_000, 1), (100, 6)])
def test_models_are_fitted_on_parts_of_useful_size(spark, monkeypatch, rows_a_task, parts):
    found = []

    class CountsParts:
        def copy(self):
            return self

        def fit(self, train):
            found.append((train.rdd.getNumPartitions(), sorted(r["count"] for r in train.groupBy("label").count().collect())))

    monkeypatch.setattr(churn_tables, "ROWS_A_TASK", rows_a_task, raising=False)
    monkeypatch.setattr(churn_tables, "candidate_models", lambda label, seed: {"counts": CountsParts()})
    monkeypatch.setattr(churn_tables, "auc", lambda model, test, label: test.count() / 600)
    table = spark.range(600).selectExpr("id AS subscriber_id", "202308 AS period", "sqrt(id) AS a", "int(id % 20 = 0) AS label")
    board = churn_tables.compare_models(table, ["a"], folds=2).first()
    assert board["folds"] == 2 and abs(board["auc_mean"] - 0.5) < 1e-9
    assert [n for n, _ in found] == [parts] * 2 and all(few == many for _, (few, many) in found)
