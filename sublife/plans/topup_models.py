"""Top-up model: training, daily scoring, validation, backfill and backtests.

The daily job is one plan (features -> model transform -> write).  Each day's
scores are published whole under (score_date, model_version), so a rerun replaces
its day, parallel runs do not disturb each other, and the backfill resumes with
the days that are not there yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_lit, month_key, shift_day, ts_lit
from ..ml.models import (confusion_cell, confusion_counts, feature_importance, load_model,
                         model_path, newest_model, save_model, score, train_forest)
from ..ml.sampling import holdout_split, oversample_minority
from ..operators.joins import day_bucket_join, keep_members
from ..operators.windows import latest
from ..session import table_path
from ..sources.published import publish_each, published, read_published
from ..sources.tables import Tables
from .reports import unique_topups
from .topups import FEATURES, topup_feature_table

TRAIN_DATES = (dt.date(2024, 1, 5), dt.date(2024, 1, 10), dt.date(2024, 1, 15), dt.date(2024, 1, 20))
VALIDATION_DATES = (dt.date(2024, 1, 25), dt.date(2024, 1, 30))
SCORING_DAY = dt.date(2024, 2, 5)
BACKFILL_RANGE = (dt.date(2024, 2, 1), dt.date(2024, 2, 4))
DEFAULT_VERSION = "v1"
FAMILY = "topup"
SCORE_SCHEMA = ("subscriber_id long, period int, score_date date, prediction int, probability int, "
                "last_amount decimal(18,2), model_version string, cycle int, days_expired int")
#: Days that one pass over the tables scores.
DAYS_AT_ONCE = 16


# ---- training ---------------------------------------------------------------------

def train_topup_model(t: Tables, train_dates: Sequence, version: str, train_share: float = 0.7,
                      seed: int = 13, models_dir: str | None = None, trees: int = 100):
    """Split, oversample the training side, fit the forest and save it under ``version``.

    Returns (model path, holdout rows with label and features).
    """
    feats = holdout_split(topup_feature_table(t, train_dates, labelled=True),
                          ["subscriber_id", "score_date"], train_share, seed)
    from ..session import checkpoint_dir
    checkpoint_dir(t.spark)
    feats = feats.checkpoint(eager=True)
    train = oversample_minority(feats.where(F.col("in_train") == 1), FEATURES, "label", seed=seed)
    model = train_forest(train, FEATURES, "label", seed=12, trees=trees)
    path = save_model(model, _model_folder(t, version, models_dir))
    return path, feats.where(F.col("in_train") == 0)


def ensure_topup_model(t: Tables, version: str, train_dates: Sequence = TRAIN_DATES,
                       models_dir: str | None = None) -> str:
    """Path of the newest saved model ``version`` for these tables.

    Only the default version is trained on demand; another that was never
    saved is an error.
    """
    path = newest_model(_model_folder(t, version, models_dir))
    if path is None:
        if version != DEFAULT_VERSION:
            raise ValueError(f"no top-up model {version!r} was saved for {t.root}")
        path, _ = train_topup_model(t, train_dates, version, models_dir=models_dir)
    return path


def _model_folder(t: Tables, version: str, models_dir: str | None) -> str:
    return model_path(t.spark, t.own_name(FAMILY), version, models_dir)


# ---- scoring ----------------------------------------------------------------------

def score_days(t: Tables, model_path_: str, days: Sequence, version: str) -> DataFrame:
    """The cycle lines of each day scored by a saved model, in the score-history layout."""
    feats = topup_feature_table(t, days, labelled=False)
    scored = score(load_model(model_path_), feats, FEATURES)
    return scored.select("subscriber_id", month_key("score_date").alias("period"),
                         "score_date", "prediction", "probability", "last_amount",
                         F.lit(version).alias("model_version"), "cycle", "days_expired")


def _slice(day, version: str) -> str:
    """The name under which a day's scores are published."""
    return f"{day}.{version}"


def _publish_days(t: Tables, model_path_: str, days: Sequence, version: str, path: str) -> None:
    """Score several days in one pass and publish each one whole."""
    name = F.concat(F.col("score_date").cast("string"), F.lit(f".{version}"))
    publish_each(score_days(t, model_path_, days, version), path, name, [_slice(d, version) for d in days])


def daily_topup_scores(t: Tables, as_of, version: str, out_dir: str | None = None,
                       models_dir: str | None = None) -> DataFrame:
    """Score day ``as_of`` with model ``version`` and replace that day in the score table."""
    model, day = ensure_topup_model(t, version, models_dir=models_dir), _as_date(as_of)
    path = table_path(t.spark, t.own_name("topup_scores"), out_dir)
    _publish_days(t, model, [day], version, path)
    return read_published(t.spark, path, SCORE_SCHEMA, [_slice(day, version)])


def scoring_backfill(t: Tables, first_day, last_day, version: str, out_dir: str | None = None,
                     models_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Score every day of [first_day, last_day] once, resuming after a stop.

    A day is finished when its scores are published, so a restart takes up the
    days that are still missing, ``DAYS_AT_ONCE`` in one pass.  Several runs may
    work on one table at once.  ``stop_after`` ends the run after that many newly
    scored days.
    """
    path = table_path(t.spark, t.own_name("topup_scores"), out_dir)
    first, last = _as_date(first_day), _as_date(last_day)
    days = [shift_day(first, i) for i in range((last - first).days + 1)]
    done = published(path)
    missing = [d for d in days if _slice(d, version) not in done][:stop_after]
    for at in range(0, len(missing), DAYS_AT_ONCE):
        model = ensure_topup_model(t, version, models_dir=models_dir)
        _publish_days(t, model, missing[at:at + DAYS_AT_ONCE], version, path)
    return read_published(t.spark, path, SCORE_SCHEMA, [_slice(d, version) for d in days])


def _as_date(d):
    from ..functions.calendar import as_date
    return as_date(d)


# ---- evaluation -------------------------------------------------------------------

def validate_by_date(t: Tables, dates: Sequence, versions: Sequence[str],
                     models_dir: str | None = None) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 per date and version."""
    feats = topup_feature_table(t, dates, labelled=True)
    parts = []
    for v in versions:
        path = ensure_topup_model(t, v, models_dir=models_dir)
        parts.append(score(load_model(path), feats, FEATURES).withColumn("model_version", F.lit(v)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return confusion_counts(scored, "label", "prediction", ["score_date", "model_version"])


def amount_band(c) -> F.Column:
    v = F.col(c) if isinstance(c, str) else c
    return (F.when(v == 1000, "1000").when(v == 5000, "5000").when(v == 10000, "10000")
            .when((v > 1000) & (v < 5000), "1000-5000").when((v > 5000) & (v < 10000), "5000-10000")
            .when(v > 10000, ">10000"))


def backtest(scores: DataFrame, topups: DataFrame, bundles: DataFrame, horizon: int = 5) -> DataFrame:
    """What each scored line did on days score_date .. score_date + horizon.

    Events are reduced to one row per (line, day) and joined on the exact
    days of each score's window, so a line's long history is never paired
    with every score.
    """
    keys = ["subscriber_id", "score_date", "model_version"]
    anchors = scores.select(*keys)
    ids = anchors.select("subscriber_id").distinct()
    tday = (unique_topups(topups).join(ids, "subscriber_id", "left_semi")
            .groupBy("subscriber_id", F.to_date("topup_at").alias("_d"))
            .agg(F.count(F.lit(1)).alias("_tn"), F.sum("amount").alias("_ts")))
    bday = (bundles.join(ids, "subscriber_id", "left_semi")
            .groupBy("subscriber_id", F.to_date("bought_at").alias("_d"))
            .agg(F.count(F.lit(1)).alias("_bn"), F.sum("price").alias("_bs")))
    t = (day_bucket_join(anchors, tday, "subscriber_id", "score_date", F.col("_d"), horizon)
         .groupBy(*keys).agg(F.sum("_tn").alias("topups_n"), F.sum("_ts").alias("topups_sum")))
    b = (day_bucket_join(anchors, bday, "subscriber_id", "score_date", F.col("_d"), horizon)
         .groupBy(*keys).agg(F.sum("_bn").alias("bundles_n"), F.sum("_bs").alias("bundles_value")))
    j = scores.join(t, keys, "left").join(b, keys, "left")
    zero = F.lit(0).cast("decimal(18,2)")
    n = F.coalesce("topups_n", F.lit(0)).cast("long")
    out = j.select(*keys, "prediction", n.alias("topups_n"),
                   F.coalesce("topups_sum", zero).cast("decimal(18,2)").alias("topups_sum"),
                   (F.col("topups_sum") / F.col("topups_n")).cast("decimal(22,6)").alias("topups_mean"),
                   (n > 0).cast("int").alias("topped_up"),
                   F.coalesce("bundles_n", F.lit(0)).cast("long").alias("bundles_n"),
                   F.coalesce("bundles_value", zero).cast("decimal(18,2)").alias("bundles_value"),
                   amount_band("last_amount").alias("amount_band"))
    return out.withColumn("cell", confusion_cell("prediction", "topped_up")).select(
        *keys, "prediction", "topups_n", "topups_sum", "topups_mean", "topped_up", "bundles_n",
        "bundles_value", "cell", "amount_band")


def bundle_mix(bt: DataFrame, bundles: DataFrame, horizon: int = 5) -> DataFrame:
    """Bundles bought by name in the days after scoring, for each day, version and confusion cell of a backtest."""
    keys = ["subscriber_id", "score_date", "model_version", "cell"]
    bought = (keep_members(bundles, bt, "subscriber_id").groupBy("subscriber_id", "name", F.to_date("bought_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price")))
    found = day_bucket_join(bt.select(*keys), bought, "subscriber_id", "score_date", F.col("day"), horizon)
    # First one row per prediction and name, so that buyers need no distinct count.
    each = found.groupBy(*keys, "name").agg(F.sum("n").alias("n"), F.sum("price").alias("price"))
    return each.groupBy("score_date", "model_version", "cell", "name").agg(
        F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers"), F.sum("price").cast("decimal(18,2)").alias("value"))


def next_topup_after_score(scores: DataFrame, topups: DataFrame, days: Sequence) -> DataFrame:
    """Next top-up from score_date + 1 day 00:00 for every (line, score_date).

    ``days`` are the scoring dates present (a parameter list).  Each top-up
    is tagged with the dates it follows and reduced with a combinable
    ``min`` per (line, date), so a line with a long or hot history is never
    gathered in one task.
    """
    from ..functions.calendar import days_between

    days = sorted(_as_date(d) for d in days)
    keys = scores.select("subscriber_id", "score_date").distinct()
    start = ts_lit(shift_day(days[0], 1))
    arr = F.array(*[date_lit(d) for d in days])
    tagged = (unique_topups(topups).where(F.col("topup_at") >= start)
              .join(keys.select("subscriber_id").distinct(), "subscriber_id", "left_semi")
              .withColumn("score_date", F.explode(F.filter(
                  arr, lambda d: F.col("topup_at") >= F.date_add(d, 1).cast("timestamp_ntz")))))
    nxt = latest(tagged, ["subscriber_id", "score_date"], ["topup_at", "topup_id"], ["topup_at", "amount"],
                 earliest=True)
    j = keys.join(nxt, ["subscriber_id", "score_date"], "left")
    return j.select("subscriber_id", "score_date", F.col("topup_at").alias("next_topup_at"),
                    F.col("amount").alias("next_amount"),
                    F.floor(days_between("topup_at", F.col("score_date").cast("timestamp_ntz")))
                    .cast("int").alias("days_to_next"),
                    F.col("topup_at").isNotNull().cast("int").alias("returned"))


def error_profile(bt: DataFrame, scores: DataFrame, nxt: DataFrame, cycles: DataFrame | None = None,
                  cycle0_only: bool = False) -> DataFrame:
    """Per confusion cell: size, share, probability, last amount, delay, returns, bundles."""
    keys = ["subscriber_id", "score_date", "model_version"]
    j = (bt.join(scores.select(*keys, "probability", "last_amount", "cycle"), keys, "left")
         .join(nxt.select("subscriber_id", "score_date", "days_to_next", "returned"),
               ["subscriber_id", "score_date"], "left"))
    if cycle0_only:
        j = j.where(F.col("cycle") == 0)
    per = j.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg(F.col("last_amount").cast("double")).alias("mean_last_amount"),
        F.avg("days_to_next").alias("mean_days_to_next"), F.avg("returned").alias("returned_share"),
        F.count_if(F.col("bundles_n") > 0).alias("bundle_buyers"),
        F.avg(F.col("bundles_value").cast("double")).alias("mean_bundles_value"))
    total = F.sum("rows").over(Window.partitionBy())
    return (per.select("cell", "rows", (F.col("rows") / total).alias("share"), "mean_probability",
                    "mean_last_amount", "mean_days_to_next", "returned_share", "bundle_buyers",
                    "mean_bundles_value"))


def probability_histogram(bt: DataFrame, scores: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of the predicted probability in ``bins`` equal steps between the extremes of each confusion cell.

    A value on an edge belongs to the higher bin, the greatest to the last one;
    whole numbers decide, so edges are exact.  Empty bins count 0.
    """
    keys = ["subscriber_id", "score_date", "model_version"]
    values = bt.select(*keys, "cell").join(scores.select(*keys, "probability"), keys).groupBy("cell", "probability").count()
    span = values.groupBy("cell").agg(F.min("probability").alias("lo"), F.max("probability").alias("hi"))
    number = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.lit(bins), 1 + F.expr(f"(probability - lo) * {bins} div (hi - lo)")))
    counts = values.join(span, "cell").groupBy("cell", number.cast("int").alias("bin")).agg(F.sum("count").alias("n"))
    step = (F.col("hi") - F.col("lo")) / bins
    return (span.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).join(counts, ["cell", "bin"], "left")
            .select("cell", "bin", (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
                    (F.col("lo") + F.col("bin") * step).alias("upper"),
                    F.coalesce("n", F.lit(0)).alias("count")))


# ---- jobs -------------------------------------------------------------------------

def topup_model_training_job(spark: SparkSession, root: str, train_dates: Sequence = TRAIN_DATES,
                             model_version: str = DEFAULT_VERSION, train_share: float = 0.7,
                             seed: int = 13, models_dir: str | None = None) -> DataFrame:
    """Train and save the model; return its predictions on the holdout rows."""
    t = Tables(spark, root)
    path, holdout = train_topup_model(t, train_dates, model_version, train_share, seed, models_dir)
    return score(load_model(path), holdout, FEATURES).select(
        "subscriber_id", "score_date", "label", "prediction", "probability")


def topup_daily_scoring_job(spark: SparkSession, root: str, as_of=SCORING_DAY,
                            model_version: str = DEFAULT_VERSION, out_dir: str | None = None,
                            models_dir: str | None = None) -> DataFrame:
    return daily_topup_scores(Tables(spark, root), as_of, model_version, out_dir, models_dir)


def topup_scoring_backfill_job(spark: SparkSession, root: str, first_day=BACKFILL_RANGE[0],
                               last_day=BACKFILL_RANGE[1], model_version: str = DEFAULT_VERSION,
                               out_dir: str | None = None, models_dir: str | None = None) -> DataFrame:
    return scoring_backfill(Tables(spark, root), first_day, last_day, model_version, out_dir, models_dir)


def topup_validation_by_date_job(spark: SparkSession, root: str, dates: Sequence = VALIDATION_DATES,
                                 versions: Sequence[str] = (DEFAULT_VERSION,),
                                 models_dir: str | None = None) -> DataFrame:
    return validate_by_date(Tables(spark, root), dates, versions, models_dir)


def _backfill_days() -> list:
    first, last = BACKFILL_RANGE
    return [shift_day(first, i) for i in range((last - first).days + 1)]


def _backfilled_scores(t: Tables, out_dir, models_dir) -> DataFrame:
    return scoring_backfill(t, BACKFILL_RANGE[0], BACKFILL_RANGE[1], DEFAULT_VERSION, out_dir, models_dir)


def topup_backtest_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       models_dir: str | None = None) -> DataFrame:
    """Backtest the score history of the backfill range against real behaviour."""
    t = Tables(spark, root)
    return backtest(_backfilled_scores(t, out_dir, models_dir), t.topups, t.bundles)


def topup_error_profile_job(spark: SparkSession, root: str, cycle0_only: bool = False,
                            out_dir: str | None = None, models_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    scores = _backfilled_scores(t, out_dir, models_dir)
    bt = backtest(scores, t.topups, t.bundles)
    days = _backfill_days()
    return error_profile(bt, scores, next_topup_after_score(scores, t.topups, days), cycle0_only=cycle0_only)


def topup_bundle_mix_job(spark: SparkSession, root: str, out_dir: str | None = None,
                         models_dir: str | None = None) -> DataFrame:
    """What people bought after being scored, by bundle name and confusion cell."""
    t = Tables(spark, root)
    return bundle_mix(backtest(_backfilled_scores(t, out_dir, models_dir), t.topups, t.bundles), t.bundles)


def topup_probability_histogram_job(spark: SparkSession, root: str, bins: int = 10, out_dir: str | None = None,
                                    models_dir: str | None = None) -> DataFrame:
    """How sure the model was in each confusion cell of the backtest."""
    t = Tables(spark, root)
    scores = _backfilled_scores(t, out_dir, models_dir)
    return probability_histogram(backtest(scores, t.topups, t.bundles), scores, bins)


def feature_importance_ranking_job(spark: SparkSession, root: str, model_version: str = DEFAULT_VERSION,
                                   k: int = 25, models_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return feature_importance(load_model(ensure_topup_model(t, model_version, models_dir=models_dir)),
                              FEATURES, k)


def train_holdout_split_job(spark: SparkSession, root: str, dates: Sequence = TRAIN_DATES,
                            train_share: float = 0.7, seed: int = 13) -> DataFrame:
    """Split the stacked top-up feature table into training and holdout keys."""
    feats = topup_feature_table(Tables(spark, root), dates, labelled=True)
    return holdout_split(feats, ["subscriber_id", "score_date"], train_share, seed).select(
        "subscriber_id", "score_date", "in_train")


def minority_oversampling_job(spark: SparkSession, root: str, dates: Sequence = TRAIN_DATES,
                              seed: int = 13, k: int = 5) -> DataFrame:
    """Balance the training side of the top-up feature table."""
    feats = holdout_split(topup_feature_table(Tables(spark, root), dates, labelled=True),
                          ["subscriber_id", "score_date"], 0.7, seed)
    train = feats.where(F.col("in_train") == 1)
    return oversample_minority(train, FEATURES, "label", k=k, seed=seed)
