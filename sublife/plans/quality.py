"""Acquisition-quality scores: latest score per line and the eligible base."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_lit, period_of
from ..operators.windows import latest
from ..sources.tables import Tables

ACTIVE_MOVES = ["ACTIVACION", "PERMANECE"]
DEFAULT_AS_OF = dt.date(2024, 1, 20)


def latest_quality_score(quality: DataFrame, as_of) -> DataFrame:
    """Newest score per line with score_date <= as_of.

    Ties on the day go to the higher prediction (a later bad score is never
    hidden), then higher probability, then greater seller_key.
    """
    q = quality.where(F.col("score_date") <= date_lit(as_of))
    return latest(q, "subscriber_id",
                  ["score_date", "prediction", "probability", "seller_key"],
                  ["score_date", "prediction", "probability", "seller_key", "dealer"])


def latest_prediction(quality: DataFrame, as_of, name: str = "prediction") -> DataFrame:
    """(subscriber_id, prediction) of the newest score on or before ``as_of``.

    Same tie order as ``latest_quality_score``, carrying only the prediction
    so the scan reads just the ordering columns.
    """
    q = quality.where(F.col("score_date") <= date_lit(as_of))
    return latest(q, "subscriber_id", ["score_date", "prediction", "probability", "seller_key"],
                  ["prediction"]).withColumnRenamed("prediction", name)


def eligible_prepaid_base(snapshot: DataFrame, quality: DataFrame, as_of) -> DataFrame:
    """Active prepaid lines, new or staying in as_of's month, latest prediction good.

    One row per subscriber_id with is_new = 1 when the line was activated
    that month.  Lines never scored by as_of are excluded.
    """
    m = period_of(as_of)
    base = (snapshot
            .where((F.col("period") == m) & (F.col("service") == "Prepaid")
                   & F.col("movement").isin(ACTIVE_MOVES) & (F.col("status") == "Active"))
            .groupBy("subscriber_id")
            .agg(F.max((F.col("movement") == "ACTIVACION").cast("int")).alias("is_new")))
    good = (latest_prediction(quality, as_of)
            .where(F.col("prediction") == 0).select("subscriber_id"))
    return base.join(good, "subscriber_id", "left_semi")


def latest_quality_score_job(spark: SparkSession, root: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_quality_score(Tables(spark, root).quality_scores, as_of)


def eligible_prepaid_base_job(spark: SparkSession, root: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return eligible_prepaid_base(t.subscriber_snapshot, t.quality_scores, as_of)


LATEST_QUALITY_SCORE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id
           ORDER BY score_date DESC, prediction DESC, probability DESC, seller_key DESC,
                    dealer DESC) AS rn
  FROM quality_scores WHERE score_date <= DATE '2024-01-20')
SELECT subscriber_id, score_date, prediction, probability, seller_key, dealer
FROM ranked WHERE rn = 1
"""

ELIGIBLE_PREPAID_BASE_SQL = """
WITH base AS (
  SELECT subscriber_id, max(CASE WHEN movement = 'ACTIVACION' THEN 1 ELSE 0 END) AS is_new
  FROM subscriber_snapshot
  WHERE period = 202401 AND service = 'Prepaid' AND status = 'Active'
    AND movement IN ('ACTIVACION', 'PERMANECE')
  GROUP BY subscriber_id),
scored AS (SELECT * FROM quality_scores WHERE score_date <= DATE '2024-01-20'),
newest AS (SELECT subscriber_id, max(score_date) AS d FROM scored GROUP BY subscriber_id),
good AS (
  SELECT s.subscriber_id FROM scored s JOIN newest n
    ON s.subscriber_id = n.subscriber_id AND s.score_date = n.d
  GROUP BY s.subscriber_id HAVING max(s.prediction) = 0)
SELECT b.subscriber_id, b.is_new FROM base b JOIN good g USING (subscriber_id)
"""
