"""Prepaid-to-postpaid migration: who migrates, what they spent, whether they stay and pay.

A migrant is a (subscriber_id, activated_at) pair of a postpaid activation of
type GROSS MIGRACION.  Top-ups in the windows before migrating are differences
of running totals, so a line's whole top-up history is never paired with its
migrations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import (add_periods, days_between, month_key, period_end, period_start,
                                  shift_day, shift_days, shift_period_col, ts_lit)
from ..functions.numeric import band
from ..operators.joins import dimension_join, interval_sums
from ..operators.windows import latest
from ..sources.tables import Tables
from .reports import unique_topups

DEFAULT_FIRST, DEFAULT_LAST = 202306, 202312
DEFAULT_CUTOFF_PERIOD = 202403
BAND_EDGES = [5000, 10000, 15000, 20000]
BAND_LABELS = ["5000-10000", "10000-15000", "15000-20000", ">=20000"]


def migrants(snapshot: DataFrame, first: int, last: int) -> DataFrame:
    """Distinct (subscriber_id, activated_at) postpaid migration activations in [first, last]."""
    return (snapshot.where(F.col("period").between(first, last) & (F.col("service") == "Postpaid")
                           & (F.col("movement") == "ACTIVACION") & (F.col("movement_type") == "GROSS MIGRACION"))
            .groupBy("subscriber_id", "activated_at").agg(F.max("plan_key").alias("plan_key")))


def _spend_band(c) -> F.Column:
    return band(c, BAND_EDGES, BAND_LABELS, "left", below="<5000")


def first_invoice(invoices: DataFrame, mig: DataFrame) -> DataFrame:
    """Earliest invoice billed at or after each migration: its due and balance."""
    j = (invoices.select("subscriber_id", "billed_at", "number", "due", "balance")
         .join(mig.select("subscriber_id", "activated_at"), "subscriber_id")
         .where(F.col("billed_at") >= F.col("activated_at")))
    return latest(j, ["subscriber_id", "activated_at"], ["billed_at", "number"], ["due", "balance"],
                  earliest=True)


def migration_profile(snapshot: DataFrame, topups: DataFrame, products: DataFrame,
                      invoices: DataFrame, sellers: DataFrame, first: int, last: int) -> DataFrame:
    """Top-ups in the three 30-day windows before each migration, plan, first bill, seller."""
    mig = migrants(snapshot, first, last)
    # Top-ups outside every window stay at the scan. Migrations can be recorded in another month.
    earliest, newest = mig.agg(F.min("activated_at"), F.max("activated_at")).first()
    if earliest is not None:
        topups = topups.where(F.col("topup_at").between(F.lit(earliest - dt.timedelta(days=91)), F.lit(newest)))
    zero = F.lit(0).cast("decimal(18,2)")
    ends = [F.col("activated_at") + F.expr("INTERVAL '0.000001' SECOND"), *(shift_days("activated_at", -d) for d in (30, 60, 90))]
    windows = {f"w{i}": (ends[i], ends[i - 1]) for i in (1, 2, 3)}
    win = (interval_sums(mig.select("subscriber_id", "activated_at"), unique_topups(topups), "subscriber_id", "topup_at",
                         windows, ["amount"])
           .withColumnsRenamed({f"{w}_amount": w for w in windows}))
    prepaid_rows = (snapshot.where(F.col("service") == "Prepaid")
                    .select("subscriber_id", "movement_day", "period", "seller_key")
                    .join(mig.select("subscriber_id", "activated_at"), "subscriber_id")
                    .where(F.col("movement_day").cast("timestamp_ntz") < F.col("activated_at")))
    seller = latest(prepaid_rows, ["subscriber_id", "activated_at"], ["movement_day", "period", "seller_key"],
                    ["seller_key"])
    seller = dimension_join(seller, sellers.select("seller_key", F.col("dealer").alias("seller_dealer")),
                            "seller_key", "left")
    codes = products.select(F.col("product_key").alias("plan_key"), F.col("code").alias("plan_code"))
    keys = ["subscriber_id", "activated_at"]
    j = (mig.join(win, keys, "left").join(first_invoice(invoices, mig), keys, "left")
         .join(seller.select(*keys, "seller_dealer"), keys, "left"))
    j = dimension_join(j, codes, "plan_key", "left")
    w = [F.coalesce(c, zero).cast("decimal(18,2)") for c in ["w1", "w2", "w3"]]
    mean = ((w[0] + w[1] + w[2]) / 3).cast("decimal(22,6)")
    return j.select("subscriber_id", "activated_at", w[0].alias("w1"), w[1].alias("w2"), w[2].alias("w3"),
                    mean.alias("mean_3w"), _spend_band(mean).alias("band"), "plan_code",
                    F.col("due").alias("first_bill"), "seller_dealer",
                    F.col("balance").alias("_first_balance"), "plan_key")


def migration_by_segment(snapshot: DataFrame, topups: DataFrame, invoices: DataFrame,
                         first: int, last: int, cutoff) -> DataFrame:
    """Per prepaid segment before migrating: tenure, top-ups, settled payments."""
    mig = migrants(snapshot, first, last).select("subscriber_id", "activated_at")
    keys = ["subscriber_id", "activated_at"]
    pre = snapshot.where(F.col("service") == "Prepaid").select(
        "subscriber_id", "period", "movement_day", "segment", F.col("activated_at").alias("_pre_act"))
    seg_rows = (pre.join(mig, "subscriber_id")
                .where(F.col("period") == shift_period_col(month_key("activated_at"), -1)))
    seg = latest(seg_rows, keys, ["movement_day", "segment"], ["segment"])
    first_pre = pre.groupBy("subscriber_id").agg(F.min("_pre_act").alias("_first_prepaid"))
    spent = (unique_topups(topups).select("subscriber_id", "topup_at", "amount").join(mig, "subscriber_id")
             .where(F.col("topup_at") < F.col("activated_at"))
             .groupBy(*keys).agg(F.sum("amount").alias("_spent")))
    paid = (invoices.where((F.col("balance") == 0) & (F.col("paid_at") < ts_lit(cutoff)))
            .groupBy("subscriber_id").agg((-F.sum("payment")).alias("_paid")))
    j = (mig.join(seg, keys, "left").join(first_pre, "subscriber_id", "left")
         .join(spent, keys, "left").join(paid, "subscriber_id", "left"))
    return (j.groupBy(F.coalesce("segment", F.lit("SIN SEGMENTO")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(days_between("activated_at", "_first_prepaid")).alias("mean_tenure_days"),
                 F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(18,2)").alias("topups_sum"),
                 F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(18,2)").alias("paid_sum"),
                 F.count_if(F.col("_spent").isNull()).alias("no_topup_lines")))


def migration_retention(snapshot: DataFrame, period: int, months: int = 4) -> DataFrame:
    """Whether each migrant of ``period`` is a live postpaid line in each of the next months."""
    mig = migrants(snapshot, period, period).select("subscriber_id").distinct()
    live = (snapshot.where(F.col("period").between(add_periods(period, 1), add_periods(period, months))
                           & (F.col("service") == "Postpaid") & (F.col("movement") != "DESCONEXION"))
            .join(mig, "subscriber_id", "left_semi")
            .groupBy("subscriber_id")
            .agg(*[F.max((F.col("period") == add_periods(period, k)).cast("int")).alias(f"k{k}")
                   for k in range(1, months + 1)]))
    return mig.join(live, "subscriber_id", "left").select(
        "subscriber_id", *[F.coalesce(f"k{k}", F.lit(0)).alias(f"k{k}") for k in range(1, months + 1)])


def cohort_payments(snapshot: DataFrame, invoices: DataFrame, period: int, cutoff) -> DataFrame:
    """Settled payments of a migrant cohort before ``cutoff``: amount, count, mean."""
    mig = migrants(snapshot, period, period).select("subscriber_id").distinct()
    settled = (invoices.where((F.col("balance") == 0) & (F.col("paid_at") < ts_lit(cutoff)))
               .join(mig, "subscriber_id", "left_semi")
               .groupBy("subscriber_id").agg((-F.sum("payment")).alias("_paid"), F.count(F.lit(1)).alias("_n")))
    j = mig.join(settled, "subscriber_id", "left")
    return j.select("subscriber_id", F.coalesce("_paid", F.lit(0)).cast("decimal(18,2)").alias("paid"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("invoices"),
                    (F.col("_paid") / F.col("_n")).cast("decimal(22,6)").alias("mean_paid"))


def migration_uplift(profile: DataFrame, products: DataFrame) -> DataFrame:
    """By band of pre-migration top-ups: spend, plan revenue, first bill and who paid it."""
    prices = products.select(F.col("product_key").alias("plan_key"), F.col("price").alias("_price"))
    j = dimension_join(profile, prices, "plan_key", "left")
    per = j.groupBy(_spend_band("w1").alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("w1").cast("decimal(18,2)").alias("prepaid_spend"),
        F.sum("_price").cast("decimal(18,2)").alias("plan_revenue"),
        F.sum("first_bill").cast("decimal(18,2)").alias("first_bill"),
        F.count_if(F.col("_first_balance") == 0).alias("_paid_lines"))
    return per.select("band", "lines", "prepaid_spend", "plan_revenue", "first_bill",
                      (F.col("prepaid_spend") - F.col("first_bill")).cast("decimal(18,2)").alias("spend_less_bill"),
                      (F.col("_paid_lines") / F.col("lines")).alias("paid_share"))


# ---- jobs -------------------------------------------------------------------------

def migration_profile_job(spark: SparkSession, root: str, first: int = DEFAULT_FIRST,
                          last: int = DEFAULT_LAST) -> DataFrame:
    t = Tables(spark, root)
    return migration_profile(t.subscriber_snapshot, t.topups, t.products, t.invoices, t.sellers,
                             first, last).drop("_first_balance", "plan_key")


def migration_by_segment_job(spark: SparkSession, root: str, first: int = DEFAULT_FIRST,
                             last: int = DEFAULT_LAST,
                             cutoff=period_start(DEFAULT_CUTOFF_PERIOD)) -> DataFrame:
    t = Tables(spark, root)
    return migration_by_segment(t.subscriber_snapshot, t.topups, t.invoices, first, last, cutoff)


def migration_retention_job(spark: SparkSession, root: str, period: int = 202303,
                            months: int = 4) -> DataFrame:
    return migration_retention(Tables(spark, root).subscriber_snapshot, period, months)


def cohort_payments_job(spark: SparkSession, root: str, period: int = 202303,
                        cutoff=period_start(DEFAULT_CUTOFF_PERIOD)) -> DataFrame:
    t = Tables(spark, root)
    return cohort_payments(t.subscriber_snapshot, t.invoices, period, cutoff)


def migration_uplift_job(spark: SparkSession, root: str, period: int = 202303) -> DataFrame:
    t = Tables(spark, root)
    prof = migration_profile(t.subscriber_snapshot, t.topups, t.products, t.invoices, t.sellers,
                             period, period)
    return migration_uplift(prof, t.products)


# ---- DuckDB check SQL ---------------------------------------------------------

def _mig_sql(first: int, last: int) -> str:
    return f"""mig AS (SELECT subscriber_id, activated_at, max(plan_key) AS plan_key FROM subscriber_snapshot
  WHERE period BETWEEN {first} AND {last} AND service = 'Postpaid' AND movement = 'ACTIVACION'
    AND movement_type = 'GROSS MIGRACION' GROUP BY 1, 2)"""


_BAND_SQL = ("CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 5000 THEN '<5000' WHEN {x} < 10000 THEN '5000-10000' "
             "WHEN {x} < 15000 THEN '10000-15000' WHEN {x} < 20000 THEN '15000-20000' ELSE '>=20000' END")
_DAYS = "date_diff('microsecond', t.topup_at, m.activated_at) / 86400000000.0"


def _profile_sql(first: int, last: int) -> str:
    return f"""{_mig_sql(first, last)},
tu AS (SELECT DISTINCT * FROM topups),
w AS (SELECT m.subscriber_id, m.activated_at,
        sum(CASE WHEN {_DAYS} BETWEEN 0 AND 30 THEN amount END) w1,
        sum(CASE WHEN {_DAYS} > 30 AND {_DAYS} <= 60 THEN amount END) w2,
        sum(CASE WHEN {_DAYS} > 60 AND {_DAYS} <= 90 THEN amount END) w3
      FROM mig m JOIN tu t ON t.subscriber_id = m.subscriber_id GROUP BY 1, 2),
fi AS (SELECT subscriber_id, activated_at, due, balance FROM (
        SELECT m.subscriber_id, m.activated_at, i.due, i.balance,
          row_number() OVER (PARTITION BY m.subscriber_id, m.activated_at ORDER BY i.billed_at, i.number) rn
        FROM mig m JOIN invoices i ON i.subscriber_id = m.subscriber_id AND i.billed_at >= m.activated_at) WHERE rn = 1),
sd AS (SELECT subscriber_id, activated_at, seller_key FROM (
        SELECT m.subscriber_id, m.activated_at, x.seller_key,
          row_number() OVER (PARTITION BY m.subscriber_id, m.activated_at
                             ORDER BY x.movement_day DESC, x.period DESC, x.seller_key DESC) rn
        FROM mig m JOIN subscriber_snapshot x ON x.subscriber_id = m.subscriber_id AND x.service = 'Prepaid'
         AND CAST(x.movement_day AS TIMESTAMP) < m.activated_at) WHERE rn = 1),
prof AS (
  SELECT m.subscriber_id, m.activated_at, coalesce(w.w1, 0) w1, coalesce(w.w2, 0) w2, coalesce(w.w3, 0) w3,
    CAST((coalesce(w.w1, 0) + coalesce(w.w2, 0) + coalesce(w.w3, 0)) / 3 AS DECIMAL(22,6)) AS mean_3w,
    p.code AS plan_code, fi.due AS first_bill, s.dealer AS seller_dealer, fi.balance AS fb, p.price
  FROM mig m LEFT JOIN w USING (subscriber_id, activated_at) LEFT JOIN fi USING (subscriber_id, activated_at)
  LEFT JOIN sd USING (subscriber_id, activated_at) LEFT JOIN sellers s ON s.seller_key = sd.seller_key
  LEFT JOIN products p ON p.product_key = m.plan_key)"""


MIGRATION_PROFILE_SQL = f"""WITH {_profile_sql(DEFAULT_FIRST, DEFAULT_LAST)}
SELECT subscriber_id, activated_at, w1, w2, w3, mean_3w, {_BAND_SQL.format(x='mean_3w')}, plan_code, first_bill,
  seller_dealer FROM prof"""

MIGRATION_UPLIFT_SQL = f"""WITH {_profile_sql(202303, 202303)}
SELECT {_BAND_SQL.format(x='w1')} AS band, count(*), sum(w1), sum(price), sum(first_bill), sum(w1) - sum(first_bill),
  count(CASE WHEN fb = 0 THEN 1 END) / count(*)
FROM prof GROUP BY 1"""

_CUT = period_start(DEFAULT_CUTOFF_PERIOD).isoformat()
MIGRATION_BY_SEGMENT_SQL = f"""WITH {_mig_sql(DEFAULT_FIRST, DEFAULT_LAST)},
seg AS (SELECT subscriber_id, activated_at, segment FROM (
  SELECT m.subscriber_id, m.activated_at, x.segment, row_number() OVER (PARTITION BY m.subscriber_id, m.activated_at
    ORDER BY x.movement_day DESC, x.segment DESC NULLS LAST) rn
  FROM mig m JOIN subscriber_snapshot x ON x.subscriber_id = m.subscriber_id AND x.service = 'Prepaid'
   AND x.period = CAST(strftime(CAST(m.activated_at AS DATE) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)) WHERE rn = 1),
fp AS (SELECT subscriber_id, min(activated_at) AS fa FROM subscriber_snapshot WHERE service = 'Prepaid' GROUP BY 1),
tu AS (SELECT DISTINCT * FROM topups),
sp AS (SELECT m.subscriber_id, m.activated_at, sum(t.amount) AS s FROM mig m JOIN tu t
        ON t.subscriber_id = m.subscriber_id AND t.topup_at < m.activated_at GROUP BY 1, 2),
pd AS (SELECT subscriber_id, -sum(payment) AS p FROM invoices WHERE balance = 0
       AND paid_at < TIMESTAMP '{_CUT} 00:00:00' GROUP BY 1)
SELECT coalesce(seg.segment, 'SIN SEGMENTO'), count(*),
  avg(date_diff('microsecond', fp.fa, m.activated_at) / 86400000000.0), coalesce(sum(sp.s), 0), coalesce(sum(pd.p), 0),
  count(CASE WHEN sp.s IS NULL THEN 1 END)
FROM mig m LEFT JOIN seg USING (subscriber_id, activated_at) LEFT JOIN fp USING (subscriber_id)
LEFT JOIN sp USING (subscriber_id, activated_at) LEFT JOIN pd USING (subscriber_id)
GROUP BY 1"""

MIGRATION_RETENTION_SQL = f"""WITH {_mig_sql(202303, 202303)},
ids AS (SELECT DISTINCT subscriber_id FROM mig)
SELECT i.subscriber_id, {", ".join(f"CASE WHEN EXISTS (SELECT 1 FROM subscriber_snapshot x WHERE x.subscriber_id = i.subscriber_id AND x.period = {add_periods(202303, k)} AND x.service = 'Postpaid' AND x.movement <> 'DESCONEXION') THEN 1 ELSE 0 END" for k in range(1, 5))}
FROM ids i"""

COHORT_PAYMENTS_SQL = f"""WITH {_mig_sql(202303, 202303)},
ids AS (SELECT DISTINCT subscriber_id FROM mig),
s AS (SELECT subscriber_id, -sum(payment) AS p, count(*) AS n FROM invoices WHERE balance = 0
      AND paid_at < TIMESTAMP '{_CUT} 00:00:00' GROUP BY 1)
SELECT i.subscriber_id, coalesce(s.p, 0), coalesce(s.n, 0), s.p / s.n FROM ids i LEFT JOIN s USING (subscriber_id)"""


# ---- campaign attribution ----------------------------------------------------------

TOPUP_BAND_EDGES = [0, 1000, 3000, 5000, 7000, 11000, 21000]
TOPUP_BAND_LABELS = ["0-1000", "1000-3000", "3000-5000", "5000-7000", "7000-11000", "11000-21000", ">=21000"]


def campaign_attribution(snapshot: DataFrame, leads: DataFrame, contacts: DataFrame, topups: DataFrame,
                         sellers: DataFrame, period: int, days: int = 30) -> DataFrame:
    """Whether each migration of ``period`` was assisted by a lead list or an answered call.

    leads: (msisdn, period, category); contacts: (msisdn, day, campaign,
    answered).  A migration is lead-assisted when its number is on a
    MIGRACION list of the month or the month before, and call-assisted when
    an answered contact falls in the ``days`` before activation.  Also: last
    answered campaign, answered calls, band of round(top-ups over the last
    three months / 3), the migration's sales channel and the prepaid segment
    of the month before.
    """
    from ..functions.text import clean_msisdn

    mig = migrants(snapshot, period, period).select("subscriber_id", "activated_at")
    rows = (snapshot.where((F.col("period") == period) & (F.col("service") == "Postpaid")
                           & (F.col("movement_type") == "GROSS MIGRACION"))
            .select("subscriber_id", "activated_at", clean_msisdn("msisdn").alias("msisdn"), "seller_key"))
    keys = ["subscriber_id", "activated_at"]
    info = latest(rows, keys, ["msisdn", "seller_key"], ["msisdn", "seller_key"])
    base = mig.join(info, keys, "left")
    listed = (leads.where(F.col("period").isin(period, add_periods(period, -1)) & (F.col("category") == "MIGRACION"))
              .select(clean_msisdn("msisdn").alias("msisdn")).distinct().withColumn("_lead", F.lit(1)))
    answered = (contacts.where(F.col("answered") == 1)
                .select(clean_msisdn("msisdn").alias("msisdn"), "day", "campaign")
                .join(base.select("msisdn", "activated_at", "subscriber_id"), "msisdn")
                .where((F.col("day") <= F.to_date("activated_at"))
                       & (F.col("day") >= F.to_date(shift_days("activated_at", -days)))))
    calls = (answered.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("answered_calls"),
                  F.max(F.struct("day", "campaign"))["campaign"].alias("last_campaign")))
    lo, hi = ts_lit(period_start(add_periods(period, -2))), ts_lit(shift_day(period_end(period), 1))
    spend = (unique_topups(topups).where((F.col("topup_at") >= lo) & (F.col("topup_at") < hi))
             .join(mig.select("subscriber_id").distinct(), "subscriber_id", "left_semi")
             .groupBy("subscriber_id").agg(F.sum("amount").alias("_spent")))
    seg = latest(snapshot.where((F.col("period") == add_periods(period, -1)) & (F.col("service") == "Prepaid")),
                 "subscriber_id", ["movement_day", "segment"], ["segment"])
    j = (base.join(listed, "msisdn", "left").join(calls, keys, "left").join(spend, "subscriber_id", "left")
         .join(seg, "subscriber_id", "left"))
    j = dimension_join(j, sellers.select("seller_key", "channel"), "seller_key", "left")
    lead, call = F.col("_lead").isNotNull(), F.coalesce("answered_calls", F.lit(0)) > 0
    mean3 = F.round(F.coalesce("_spent", F.lit(0)) / 3, 0)
    return j.select(
        *keys, "msisdn", (lead | call).cast("int").alias("assisted"),
        F.when(lead & call, "LEAD Y LLAMADA").when(lead, "LEAD").when(call, "LLAMADA").otherwise("NO ASISTIDA")
        .alias("assisted_by"),
        "last_campaign", F.coalesce("answered_calls", F.lit(0)).cast("long").alias("answered_calls"),
        band(mean3, TOPUP_BAND_EDGES, TOPUP_BAND_LABELS, "left").alias("topup_band"), "channel", "segment")
