"""Churn feature tables (postpaid and prepaid), target encoding and model comparison.

Each table is a fold of left joins of key-unique blocks onto its base, so it
keeps exactly one row per line; defaults are filled after the joins.  The
prepaid table's base is checkpointed before its blocks look up their lines, and
the table before the cross-validated comparison, which reuses it for every fold
and model.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import add_periods, period_end, period_of, period_start, ts_lit
from ..functions.text import HOME_CARRIER, clean_msisdn
from ..ml.encoding import apply_target_encoding, fit_target_encoding
from ..ml.models import auc, candidate_models
from ..ml.sampling import holdout_split, kfold, oversample_minority
from ..operators.joins import assemble
from ..operators.windows import latest
from ..session import checkpoint_dir, table_path
from ..sources.sinks import overwrite_partitions
from ..sources.tables import Tables, own_name
from . import postpaid as pp
from .porting import hopper_profile, port_log_clean
from .prepaid import prepaid_churn_base, prepaid_engagement, spend_profile, topup_timing
from .profiles import activation_origin
from .retention import account_flags, competitor_exposure, port_intent, with_derived

CATEGORICAL = ["plan_family", "cycle_day", "channel", "gender", "origin"]
POSTPAID_CATEGORICAL = CATEGORICAL + ["main_network", "ticket_class", "churn_type_prev", "activation_type", "credit_class"]
PREPAID_FEATURES = [
    "is_new", "tenure_days", "quality", "dealer_churn_ratio", "from_postpaid",
    "total", "weekend", "midweek", "daytime", "night",
    "all_topups", "all_topup_sum", "all_topup_mean", "m1_topups", "m1_topup_sum", "m3_topups",
    "m3_topup_sum", "all_bundles", "m3_bundles", "m3_bundle_sum",
    "complaints", "mb", "data_days", "out_calls", "out_failed"]
#: Labelled months of the comparison.
COMPARISON_PERIODS = (202307, 202308)
FITTED_AT_ONCE = 6
#: Training rows that one task works on.
ROWS_A_TASK = 100_000


# ---- target encoding --------------------------------------------------------------

def encoding_input(t: Tables, period: int, seed: int = 13) -> DataFrame:
    """Live postpaid lines of ``period`` with their next-month port-out target and split."""
    base = pp.postpaid_base(t.subscriber_snapshot, t.products, t.sellers, t.customers, period_end(period))
    labels = pp.churn_labels(t.subscriber_snapshot, period).select("subscriber_id", "port_out")
    return holdout_split(base.join(labels, "subscriber_id", "left"), ["subscriber_id"], 0.7, seed)


# ---- prepaid churn table ------------------------------------------------------------

def prepaid_churn_table(t: Tables, period: int) -> DataFrame:
    """One row per staying or porting prepaid line: 25 features and the port-out label."""
    # Computed once: every feature block looks up the lines of the base.
    checkpoint_dir(t.spark)
    base = prepaid_churn_base(t.subscriber_snapshot, t.quality_scores, t.sellers, period).checkpoint()
    timing = topup_timing(t.topups, period).select("subscriber_id", "total", "weekend", "midweek",
                                                   "daytime", "night")
    spend = spend_profile(base, t.topups, t.bundles, period)
    engage = prepaid_engagement(base, t.tickets, t.data_daily, t.voice_daily, period)
    j = assemble(base, [timing, spend, engage], "subscriber_id")
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PREPAID_FEATURES]
    return j.select("subscriber_id", F.lit(period).cast("int").alias("period"), *feats,
                    F.col("label").cast("int").alias("label"))


def prepaid_churn_tables(t: Tables, periods: Sequence[int]) -> DataFrame:
    with ThreadPool(len(periods)) as pool:
        parts = pool.map(lambda p: prepaid_churn_table(t, p), periods, chunksize=1)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(table: DataFrame, features: Sequence[str], label: str = "label", folds: int = 3,
                   seed: int = 13, keys: Sequence[str] = ("subscriber_id", "period")) -> DataFrame:
    """Cross-validated AUC leaderboard with minority oversampling inside each training fold.

    Fitting is a long chain of short jobs, so the models of all folds are fitted side
    by side, on parts of ``ROWS_A_TASK`` rows: smaller ones cost more in tasks than in work.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    data = kfold(table, list(keys), folds, seed).checkpoint(eager=True)
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    # Evened out, a training fold holds at most twice its rows.
    parts = math.ceil(2 * data.count() * (folds - 1) / folds / ROWS_A_TASK) or 1

    def vectors(rows: DataFrame, *others: str) -> DataFrame:
        return asm.transform(rows).select(*others, F.col(label).cast("double").alias(label), "features")

    def training_rows(fold: int) -> DataFrame:
        train = oversample_minority(data.where(F.col("fold") != fold), features, label, list(keys), seed=seed)
        evened = vectors(train).repartition(parts).cache()
        evened.count()  # kept before several models read it at once
        return evened

    tests = vectors(data, "fold").cache()
    with ThreadPool(FITTED_AT_ONCE) as pool:
        trains = pool.map(training_rows, range(folds), chunksize=1)
        fits = [(name, f, model.copy()) for name, model in candidate_models(label, seed).items() for f in range(folds)]
        results = pool.map(lambda m: (m[0], m[1], auc(m[2].fit(trains[m[1]]), tests.where(F.col("fold") == m[1]), label)),
                           fits, chunksize=1)
    for cached in [tests, *trains]:
        cached.unpersist()
    rows = spark.createDataFrame(results, "model string, fold int, auc double")
    board = rows.groupBy("model").agg(F.avg("auc").alias("auc_mean"), F.min("auc").alias("auc_min"),
                                      F.max("auc").alias("auc_max"), F.count(F.lit(1)).alias("folds"))
    from pyspark.sql import Window
    return board.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("auc_mean"), "model")))


# ---- postpaid churn table ----------------------------------------------------------

def already_porting(ports: DataFrame, snapshot: DataFrame, as_of, home: str = HOME_CARRIER) -> DataFrame:
    """Lines whose number left the home carrier in the porting log this month, up to as_of."""
    m = period_of(as_of)
    outs = (port_log_clean(ports).where((F.col("donor") == home)
                                        & (F.col("ported_at") >= ts_lit(period_start(m)))
                                        & (F.col("ported_at") < ts_lit(as_of)))
            .select("msisdn").distinct())
    numbers = snapshot.where(F.col("period") == m).select("subscriber_id", clean_msisdn("msisdn").alias("msisdn"))
    return numbers.join(outs, "msisdn", "left_semi").select("subscriber_id").distinct()


def high_risk_lines(records: DataFrame, period: int) -> DataFrame:
    """Lines whose newest early-churn score up to ``period`` is high risk; of several in a month the highest counts."""
    scores = records.where((F.col("kind") == "RIESGO") & (F.col("period") <= period))
    return (latest(scores, "subscriber_id", ["period", "probability", "high_risk"], ["high_risk"])
            .where("high_risk = 1").select("subscriber_id"))


def postpaid_churn_table(t: Tables, as_of, seed: int = 13) -> DataFrame:
    """The postpaid churn table of as_of: the live base with sixteen feature blocks, defaults, filters, encoding.

    All blocks are aggregates by line, so the joins reuse their partitioning.

    Lines that are already porting out are dropped, and so are lines whose
    newest early-churn score up to that month is high risk: other campaigns
    handle them.  Bills count up to as_of.
    """
    m = period_of(as_of)
    snap = t.subscriber_snapshot
    base = pp.postpaid_base(snap, t.products, t.sellers, t.customers, as_of)
    prev = pp.churn_labels(snap, add_periods(m, -1)).select(
        "subscriber_id", F.col("churn_type").alias("churn_type_prev"))
    labels = pp.churn_labels(snap, m).select("subscriber_id", "churn", "port_out", "churn_by_cutoff")
    usage = pp.data_usage_30d(t.data_daily, as_of)
    network = pp.main_network_history(snap, t.data_daily, m)
    voice_h = pp.voice_history(snap, t.voice_daily, m)
    voice_n = pp.voice_30d(t.voice_daily, as_of)
    tickets = pp.ticket_features(t.tickets, as_of)
    ordinal = pp.line_ordinal(snap, m).select("subscriber_id", "line_rank", F.col("lines").alias("customer_lines"))
    billing = pp.billing_profile(t.invoices, as_of)
    discount = pp.discount_flag(snap, t.products, t.invoices.where(F.col("billed_at") < ts_lit(as_of)), m).select(
        "subscriber_id", F.col("plan_price").alias("price"), "discounted")
    rivals = competitor_exposure(snap, t.rival_calls, t.number_contacts, as_of).drop("last_rival_call")
    flags = account_flags(snap, t.line_records, m).drop("early_churn")
    numbers = latest(snap.where(F.col("period") == m), "subscriber_id", ["movement_day", "msisdn"], ["msisdn"]) \
        .select("subscriber_id", clean_msisdn("msisdn").alias("msisdn"))
    hoppers = (hopper_profile(port_log_clean(t.ports), snap, as_of).select("msisdn")
               .join(numbers, "msisdn").select("subscriber_id").distinct().withColumn("hopper", F.lit(1)))
    pins = (port_intent(t.port_requests, as_of).join(numbers, "msisdn").groupBy("subscriber_id")
            .agg(F.lit(1).alias("asked_pin"), F.datediff(F.lit(as_of).cast("date"), F.max("pin_at")).alias("days_since_pin")))
    # The origin is the one reconciled with how the line was won.
    j = assemble(base.drop("origin"), [activation_origin(snap, as_of), labels, prev, usage, network, voice_h, voice_n, tickets,
                                       ordinal, billing, discount, hoppers, rivals, flags, pins], "subscriber_id")
    j = with_derived(j, F.ceil("tenure_days"))
    j = j.join(already_porting(t.ports, snap, as_of), "subscriber_id", "left_anti")
    j = j.join(high_risk_lines(t.line_records, m), "subscriber_id", "left_anti")
    text_defaults = {"churn_type_prev": "PERMANECE", "main_network": "SIN TRAFICO", "ticket_class": "NINGUNO",
                     "channel": "SIN DATO", "credit_class": "NA"}
    numeric = [c for c, typ in j.dtypes if c not in ("subscriber_id", "customer_key")
               and typ not in ("string", "date", "timestamp_ntz")]
    j = j.fillna(text_defaults).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in numeric else F.col(c) for c in j.columns])
    # Computed once: the encoding reads the table again for every column.
    checkpoint_dir(t.spark)
    split = holdout_split(j, ["subscriber_id"], 0.7, seed).checkpoint()
    enc = fit_target_encoding(split, POSTPAID_CATEGORICAL, "port_out")
    return apply_target_encoding(split, enc, POSTPAID_CATEGORICAL).withColumn("as_of", F.lit(as_of).cast("date"))


# ---- jobs -------------------------------------------------------------------------

def mean_target_encoding_job(spark: SparkSession, root: str, period: int = 202312, seed: int = 13) -> DataFrame:
    """Encode the postpaid base's categories by next-month port-out, fitted on training lines."""
    return fit_target_encoding(encoding_input(Tables(spark, root), period, seed), CATEGORICAL, "port_out")


def prepaid_churn_table_job(spark: SparkSession, root: str, period: int = 202308,
                            out_dir: str | None = None) -> DataFrame:
    """Build and write one month of the prepaid churn table (period partition replaced)."""
    out = prepaid_churn_table(Tables(spark, root), period)
    return overwrite_partitions(out, table_path(spark, own_name("prepaid_churn_table", root), out_dir), ["period"],
                                F.col("period") == period)


def portout_model_comparison_job(spark: SparkSession, root: str,
                                 periods: Sequence[int] = COMPARISON_PERIODS, folds: int = 3,
                                 seed: int = 13) -> DataFrame:
    table = prepaid_churn_tables(Tables(spark, root), periods)
    return compare_models(table, PREPAID_FEATURES, "label", folds, seed)


def postpaid_churn_table_job(spark: SparkSession, root: str, as_of=dt.date(2024, 1, 20),
                             out_dir: str | None = None) -> DataFrame:
    """Build the postpaid churn table for as_of and replace its partition."""
    out = postpaid_churn_table(Tables(spark, root), as_of)
    return overwrite_partitions(out, table_path(spark, own_name("postpaid_churn_table", root), out_dir), ["as_of"],
                                F.col("as_of") == F.lit(as_of).cast("date"))
