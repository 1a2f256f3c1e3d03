"""Jobs without check SQL: laws, round trips, reruns, restarts and brute-force checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import duck, sf_root
from fixtures import make
from sublife.ml.encoding import fit_target_encoding
from sublife.plans import churn_tables, ingest, topup_models, topups
from sublife.sources.published import published, read_published
from sublife.sources.schemas import SCHEMAS
from sublife.sources.sinks import append_table, refresh_table
from sublife.sources.tables import SchemaMismatch, Tables, read_table
from sublife.streaming import counted_once, topup_totals


def test_target_encoding_matches_pandas(spark):
    rows = [(1, "a", None, 1, 1), (2, "a", "x", 0, 1), (3, "b", "x", 1, 1), (4, "c", None, 1, 0), (5, None, "y", 0, 1)]
    df = spark.createDataFrame(rows, "k int, c1 string, c2 string, y int, in_train int")
    got = {(r["column_name"], r["value"]): (r["train_rows"], r["encoding"])
           for r in fit_target_encoding(df, ["c1", "c2"], "y").collect()}
    overall = np.mean([1, 0, 1, 0])
    assert got[("c1", "a")] == (2, 0.5) and got[("c1", "c")] == (0, overall)
    assert got[("c1", None)] == (1, 0.0) and got[("c2", None)] == (1, 1.0)


@pytest.fixture(scope="module")
def models_dir():
    return tempfile.mkdtemp(prefix="sublife-models-", dir="/tmp")


def test_training_scoring_rerun_and_backtest(spark, models_dir):
    root = sf_root("sf0.01")
    out = tempfile.mkdtemp(prefix="sublife-scores-", dir="/tmp")
    hold = topup_models.topup_model_training_job(spark, root, models_dir=models_dir)
    assert hold.count() > 0
    day = topup_models.SCORING_DAY
    first = topup_models.topup_daily_scoring_job(spark, root, day, out_dir=out, models_dir=models_dir).toPandas()
    n1 = len(first)
    again = topup_models.topup_daily_scoring_job(spark, root, day, out_dir=out, models_dir=models_dir)
    pdf = again.toPandas()
    assert len(pdf) == n1
    feats = topups.topup_feature_table(Tables(spark, root), [day], labelled=False)
    assert n1 == feats.count()
    if (pdf.prediction == 1).any() and (pdf.prediction == 0).any():
        assert pdf[pdf.prediction == 0].probability.max() <= pdf[pdf.prediction == 1].probability.min()
    # Backtest against a brute-force count in DuckDB over the written scores.
    bt = topup_models.backtest(again, Tables(spark, root).topups, Tables(spark, root).bundles).toPandas()
    con = duck(root)
    con.register("scores", pdf)
    want = con.execute("""
        SELECT s.subscriber_id, count(DISTINCT t.topup_id) AS n
        FROM scores s LEFT JOIN topups t ON t.subscriber_id = s.subscriber_id
         AND CAST(t.topup_at AS DATE) BETWEEN s.score_date AND s.score_date + INTERVAL 5 DAY
        GROUP BY 1""").df()
    merged = bt.merge(want, on="subscriber_id")
    assert (merged.topups_n == merged.n).all() and len(merged) == n1


def test_backfill_resumes_without_duplicates(spark, models_dir):
    root = sf_root("sf0.01")
    t = Tables(spark, root)
    a = tempfile.mkdtemp(prefix="sublife-bf-", dir="/tmp")
    b = tempfile.mkdtemp(prefix="sublife-bf-", dir="/tmp")
    first, last = dt.date(2024, 2, 1), dt.date(2024, 2, 3)
    topup_models.scoring_backfill(t, first, last, "v1", out_dir=a, models_dir=models_dir, stop_after=1)
    resumed = topup_models.scoring_backfill(t, first, last, "v1", out_dir=a, models_dir=models_dir)
    whole = topup_models.scoring_backfill(t, first, last, "v1", out_dir=b, models_dir=models_dir)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert resumed.groupBy("subscriber_id", "score_date").count().where("count > 1").count() == 0


def test_jobs_share_one_score_table_at_the_same_time(spark, models_dir, tmp_path):
    root, out = sf_root("sf0.001"), str(tmp_path)
    topup_models.ensure_topup_model(Tables(spark, root), "v1", models_dir=models_dir)
    jobs = [topup_models.topup_scoring_backfill_job, topup_models.topup_backtest_job, topup_models.topup_error_profile_job,
            topup_models.topup_probability_histogram_job]
    with ThreadPoolExecutor(len(jobs)) as pool:
        scores, tested, profile, bins = pool.map(
            lambda job: job(spark, root, out_dir=out, models_dir=models_dir).collect(), jobs)
    assert len(scores) == len(tested) == sum(r["rows"] for r in profile) == sum(r["count"] for r in bins) > 0


def test_appends_and_refreshes_at_the_same_time(spark, tmp_path):
    path = str(tmp_path / "table")
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: append_table(spark.range(i * 10, i * 10 + 10), path), range(12)))
    assert sorted(r.id for r in read_published(spark, path, "id long").collect()) == list(range(120))
    assert refresh_table(spark.range(5), path).count() == 5
    append_table(spark.range(5, 7), path)
    before = read_published(spark, path, "id long")
    refresh_table(spark.range(0), path)
    assert before.count() == 7 and read_published(spark, path, "id long").count() == 0


def test_schema_mismatch_fails_before_any_write(spark, tmp_path):
    bad = tmp_path / "root"
    spark.read.parquet(os.path.join(sf_root("sf0.001"), "topups.parquet")) \
        .withColumn("amount", F.col("amount").cast("double")).write.parquet(str(bad / "topups.parquet"))
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatch):
        ingest.topups_ingest_job(spark, str(bad), out_dir=str(out))
    assert not out.exists()


def test_snapshot_ingest_rerun_keeps_one_copy(spark, tmp_path):
    root = sf_root("odd")
    a = ingest.snapshot_ingest_job(spark, root, [202401], out_dir=str(tmp_path)).count()
    b = ingest.snapshot_ingest_job(spark, root, [202401], out_dir=str(tmp_path)).count()
    direct = ingest.clean_snapshot(read_table(spark, root, "subscriber_snapshot"), [202401]).count()
    assert a == b == direct


def test_line_sample_repeatable_and_uniform(spark):
    root = sf_root("sf0.01")
    snap = read_table(spark, root, "subscriber_snapshot")
    a = {r[0] for r in ingest.line_sample(snap.repartition(3), 202401, 20, 5).collect()}
    b = {r[0] for r in ingest.line_sample(snap.repartition(6), 202401, 20, 5).collect()}
    c = {r[0] for r in ingest.line_sample(snap, 202401, 20, 6).collect()}
    pop = {r[0] for r in snap.where("period = 202401").select("subscriber_id").distinct().collect()}
    assert a == b and a <= pop and len(a) == 20 and a != c
    hits = {}
    for seed in range(30):
        for s in ingest.line_sample(snap, 202401, 20, seed).collect():
            hits[s[0]] = hits.get(s[0], 0) + 1
    rate = np.mean([hits.get(p, 0) / 30 for p in pop])
    assert abs(rate - 20 / len(pop)) < 0.02


def test_approx_quantiles_within_rank_error(spark):
    root = sf_root("sf0.01")
    got = ingest.topup_amount_quantiles_approx(read_table(spark, root, "topups")).toPandas()
    con = duck(root)
    vals = con.execute("SELECT year(topup_at) * 100 + month(topup_at) AS p, CAST(amount AS DOUBLE) AS a "
                       "FROM (SELECT DISTINCT * FROM topups)").df()
    for _, r in got.iterrows():
        a = np.sort(vals[vals.p == r.period].a.to_numpy())
        assert len(a) == r.n
        lo, hi = np.searchsorted(a, r.value, "left"), np.searchsorted(a, r.value, "right")
        target = r.p * r.n
        assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1


def test_stream_resumes_after_new_files(spark, tmp_path):
    root = sf_root("odd")
    src = spark.read.parquet(os.path.join(root, "topups.parquet"))
    feed = str(tmp_path / "feed")
    parts = [src.where(F.pmod("topup_id", F.lit(4)) == i) for i in range(4)]
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(feed)
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    topup_totals.run_daily_totals(spark, feed, out, ck, max_files=1)
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(feed)
    parts[0].coalesce(1).write.mode("append").parquet(feed)
    final = topup_totals.run_daily_totals(spark, feed, out, ck, max_files=1)
    got = sorted((str(r["day"]), r["channel"] or "", r["topups"], float(r["amount"])) for r in final.collect())
    want = duck(root).execute(topup_totals.TOPUP_STREAM_DAILY_TOTALS_SQL).fetchall()
    want = sorted((str(d), c or "", n, float(a)) for d, c, n, a in want)
    assert got == want


def test_old_rows_of_the_feed_count_once_without_stream_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counted_once, "BATCHES_APART", 2)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "totals")
    first = {"topup_id": 1, "subscriber_id": 1, "channel": "APP", "topup_at": "2023-01-05T10:00:00", "amount": 5}
    for i in range(6):
        rows = [first, {**first, "topup_id": 10 + i, "topup_at": f"2024-01-0{i + 1}T00:00:00"}]
        make(spark, "topups", rows).coalesce(1).write.mode("append").parquet(feed)
        got = topup_totals.run_daily_totals(spark, feed, out)
    assert {(str(r["day"]), r["topups"], int(r["amount"])) for r in got.collect()} == {
        ("2023-01-05", 1, 5), *((f"2024-01-0{i}", 1, 5) for i in range(1, 7))}
    assert not (tmp_path / "totals" / "_progress" / "state").exists()
    assert len(published(f"{out}/totals")) <= 4


def test_prepaid_churn_table_grain(spark):
    root = sf_root("sf0.01")
    t = Tables(spark, root)
    table = churn_tables.prepaid_churn_table(t, 202308)
    assert table.count() == table.select("subscriber_id").distinct().count()
    assert len(churn_tables.PREPAID_FEATURES) == 25
    assert table.where(F.greatest(*[F.col(c).isNull().cast("int") for c in churn_tables.PREPAID_FEATURES]) == 1).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_stacked_features_equal_per_day_union(spark, sf):
    t = Tables(spark, sf_root(sf))
    dates = [dt.date(2023, 12, 31), dt.date(2024, 1, 5), dt.date(2024, 1, 20), dt.date(2024, 3, 1)]
    stacked = sorted(map(tuple, topups.topup_feature_table(t, dates, True).collect()))
    per_day = []
    for d in dates:
        per_day += [tuple(r) for r in topups.topup_features_for_day(t, d, True).collect()]
    assert stacked == sorted(per_day)
