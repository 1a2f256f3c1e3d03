"""Postpaid churn features: the live base, next-month labels and usage blocks.

Every block is keyed on subscriber_id with at most one row per line, so the
churn table is a chain of left joins on one key that keeps the base's grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import (add_periods, date_lit, days_between, month_key, period_end,
                                  period_of, period_start, shift_day, ts_lit)
from ..functions.numeric import BYTES_PER_GB
from ..functions.text import clean_upper, digits_msisdn, standard_carrier
from ..operators.joins import dimension_join
from ..operators.windows import latest
from ..sources.schemas import NETWORK_COLUMNS
from ..sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 1, 20)
DEFAULT_PERIOD = 202401
PLAN_SIZES = ["XS", "S", "M", "ILIMITADO", "L", "XL"]
CYCLE_DAYS = ["01", "05", "10", "15", "20", "25"]
SECONDARY_NETWORKS = [("ALLIED 3G", "allied_3g"), ("PARTNER A 4G", "partner_a_4g"),
                      ("PARTNER A 3G", "partner_a_3g"), ("PARTNER B 3G", "partner_b_3g"),
                      ("PARTNER C 3G", "partner_c_3g"), ("OTHER 3G", "other_3g")]
TRANSFERRED_TOPIC = "LLAMADA TRANSFERIDA A OTRA ÁREA"
TICKET_KINDS = ["QUEJA", "PETICIÓN", "CONSULTAS"]


def plan_family(commercial_type: Column, name: Column) -> Column:
    """Plan family: broadband or business type, then size word in the name."""
    t, n = F.upper(commercial_type), F.upper(name)
    expr = F.when(t.isin("BANDA ANCHA", "EMPRESAS"), t)
    for size in PLAN_SIZES:
        expr = expr.when(n.rlike(rf"\b{size}\b"), F.lit(size))
    return expr.when(n.contains("INTERNET MOVIL"), "INTERNET MOVIL").otherwise("OTRO")


def cycle_day(billing_cycle: Column) -> Column:
    """First of the cycle days 01, 05, ... 25 found in free text, else '00'."""
    expr = None
    for d in CYCLE_DAYS:
        cond = billing_cycle.contains(d)
        expr = F.when(cond, d) if expr is None else expr.when(cond, d)
    return expr.otherwise("00")


#: The newest row of a line comes last in this order.
LIVE_ORDER = ["movement_day", "activated_at", "plan_key", "customer_key", "seller_key", "billing_cycle", "origin_carrier"]


def live_rows(snapshot: DataFrame, period: int) -> DataFrame:
    """All postpaid rows of a month but those of leavers."""
    return snapshot.where((F.col("period") == period) & (F.col("service") == "Postpaid") & (F.col("movement") != "DESCONEXION"))


def postpaid_live_rows(snapshot: DataFrame, period: int) -> DataFrame:
    """Newest live postpaid row per line in a month."""
    return latest(live_rows(snapshot, period), "subscriber_id", LIVE_ORDER,
                  ["activated_at", "plan_key", "customer_key", "seller_key", "billing_cycle",
                   "origin_carrier", "movement_type", "msisdn"])


def postpaid_base(snapshot: DataFrame, products: DataFrame, sellers: DataFrame,
                  customers: DataFrame, as_of) -> DataFrame:
    """Live postpaid lines of as_of's month with tenure, plan, cycle, channel, gender, origin."""
    rows = postpaid_live_rows(snapshot, period_of(as_of))
    plans = products.where(F.col("kind") == "PLAN").select(
        F.col("product_key").alias("plan_key"), "commercial_type", F.col("name").alias("_plan_name"))
    j = dimension_join(rows, plans, "plan_key")
    j = dimension_join(j, sellers.select("seller_key", "channel"), "seller_key")
    j = dimension_join(j, customers.select("customer_key", "gender"), "customer_key")
    g = clean_upper("gender")
    return j.select(
        "subscriber_id", "customer_key",
        days_between(ts_lit(as_of), "activated_at").alias("tenure_days"),
        plan_family(F.col("commercial_type"), F.col("_plan_name")).alias("plan_family"),
        cycle_day(F.col("billing_cycle")).alias("cycle_day"), "channel",
        F.when(g.isin("M", "F"), g).otherwise("NO CLASIFICADO").alias("gender"),
        F.coalesce(standard_carrier("origin_carrier"), F.lit("LINEA NUEVA")).alias("origin"))


def base_lines(snapshot: DataFrame, period: int) -> DataFrame:
    """subscriber_id of the live postpaid base of a month."""
    return postpaid_live_rows(snapshot, period).select("subscriber_id")


def churn_labels(snapshot: DataFrame, period: int, cutoff_day: int = 15) -> DataFrame:
    """Whether each live postpaid line of ``period`` leaves the next month."""
    nxt = add_periods(period, 1)
    cutoff = date_lit(dt.date(nxt // 100, nxt % 100, cutoff_day))
    exits = (snapshot.where((F.col("period") == nxt) & (F.col("service") == "Postpaid")
                            & (F.col("movement") == "DESCONEXION"))
             .groupBy("subscriber_id")
             .agg(F.min(F.struct("movement_day", "movement_type")).alias("_first"),
                  F.max((F.col("movement_type") == "CHURN PORTABILIDAD").cast("int")).alias("_port"),
                  F.max((F.col("movement_day") <= cutoff).cast("int")).alias("_early")))
    return (base_lines(snapshot, period).join(exits, "subscriber_id", "left")
            .select("subscriber_id", F.col("_first").isNotNull().cast("int").alias("churn"),
                    F.coalesce("_first.movement_type", F.lit("PERMANECE")).alias("churn_type"),
                    F.coalesce("_port", F.lit(0)).alias("port_out"),
                    F.coalesce("_early", F.lit(0)).alias("churn_by_cutoff")))


def _gb_row(cols: list[str]) -> Column:
    total = None
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)")
        total = v if total is None else total + v
    return F.round(total / F.lit(BYTES_PER_GB).cast("decimal(20,0)"), 2)


def data_usage_30d(data: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Postpaid GB over [as_of - days, as_of): total, 3G, partner and own network."""
    rows = data.where((F.col("service") == "Postpaid")
                      & (F.col("day") >= date_lit(shift_day(as_of, -days))) & (F.col("day") < date_lit(as_of)))
    measures = {
        "total_gb": ["total_bytes"],
        "gb_3g": ["allied_3g", "partner_a_3g", "partner_b_3g", "partner_c_3g", "other_3g"],
        "partner_gb": ["partner_a_3g", "partner_a_4g", "partner_b_3g", "partner_b_4g",
                       "partner_c_3g", "partner_c_4g"],
        "own_gb": ["own_4g", "allied_3g", "allied_4g"],
    }
    return rows.groupBy("subscriber_id").agg(
        *[F.sum(_gb_row(cols)).cast("decimal(20,2)").alias(name) for name, cols in measures.items()])


def monthly_networks(data: DataFrame, first: int, last: int) -> DataFrame:
    """Bytes of each line and month from ``first`` to ``last``, in total and by network."""
    return (data.where(F.col("day").between(date_lit(period_start(first)), date_lit(period_end(last))))
            .groupBy("subscriber_id", month_key("day").alias("month"))
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ["total_bytes", *NETWORK_COLUMNS]]))


def main_network_history(snapshot: DataFrame, data: DataFrame, period: int, months: int = 13,
                         floor: float = 0.2, monthly: DataFrame | None = None) -> DataFrame:
    """Mean monthly GB over the previous ``months`` and the main network used.

    ``monthly`` can be given where it is already at hand for these months (see ``monthly_networks``).
    """
    lines = base_lines(snapshot, period)
    first, last = add_periods(period, -months), add_periods(period, -1)
    monthly = monthly_networks(data, first, last) if monthly is None else monthly
    monthly = monthly.where(F.col("month").between(first, last) & (F.col("total_bytes") > 0))
    per = monthly.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).cast("int").alias("months_with_traffic"),
        F.avg(F.col("total_bytes") / BYTES_PER_GB).alias("mean_gb"),
        F.sum("total_bytes").alias("_tot"), *[F.sum(c).alias(c) for _, c in SECONDARY_NETWORKS])
    shares = [(label, F.col(c) / F.col("_tot")) for label, c in SECONDARY_NETWORKS]
    top = F.greatest(*[s for _, s in shares])
    main = F.when(F.col("_tot").isNull(), "SIN TRAFICO").when(top < floor, "OWN 4G")
    for label, s in shares:
        main = main.when(s == top, label)
    return (lines.join(per, "subscriber_id", "left")
            .select("subscriber_id", F.coalesce("months_with_traffic", F.lit(0)).alias("months_with_traffic"),
                    "mean_gb", main.alias("main_network")))


def voice_history(snapshot: DataFrame, voice: DataFrame, period: int, months: int = 13) -> DataFrame:
    """Minutes per month and per call by direction over the previous ``months``."""
    lines = base_lines(snapshot, period)
    lo, hi = period_start(add_periods(period, -months)), period_end(add_periods(period, -1))
    rows = voice.where((F.col("service") == "Postpaid") & F.col("day").between(date_lit(lo), date_lit(hi)))
    # By month first: months then need no distinct count, and few rows are shuffled.  Decimal sums do not depend on order.
    monthly, totals = [], []
    for d, p in [("SALIENTE", "out"), ("ENTRANTE", "in")]:
        is_d = F.col("direction") == d
        monthly += [F.sum(F.when(is_d, F.col("duration").cast("decimal(20,3)"))).alias(f"_{p}_sec"),
                    F.sum(F.when(is_d, F.col("calls"))).alias(f"_{p}_calls"), F.max(is_d).cast("int").alias(f"_{p}_months")]
        totals += [F.sum(f"_{p}_{c}").alias(f"_{p}_{c}") for c in ("sec", "calls", "months")]
    per = rows.groupBy("subscriber_id", month_key("day").alias("month")).agg(*monthly).groupBy("subscriber_id").agg(*totals)
    cols = []
    for p in ["out", "in"]:
        minutes = F.col(f"_{p}_sec").cast("double") / 60
        cols += [F.try_divide(minutes, F.col(f"_{p}_months").cast("double")).alias(f"{p}_min_per_month"),
                 F.try_divide(minutes, F.col(f"_{p}_calls").cast("double")).alias(f"{p}_min_per_call")]
    return lines.join(per, "subscriber_id", "left").select("subscriber_id", *cols)


def voice_30d(voice: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Postpaid minutes and rows with calls, by direction, over [as_of - days, as_of)."""
    rows = voice.where((F.col("service") == "Postpaid")
                       & (F.col("day") >= date_lit(shift_day(as_of, -days))) & (F.col("day") < date_lit(as_of)))
    out, inn = F.col("direction") == "SALIENTE", F.col("direction") == "ENTRANTE"
    return rows.groupBy("subscriber_id").agg(
        (F.coalesce(F.sum(F.when(out, F.col("duration"))), F.lit(0.0)) / 60).alias("out_minutes"),
        (F.coalesce(F.sum(F.when(inn, F.col("duration"))), F.lit(0.0)) / 60).alias("in_minutes"),
        F.count_if(out & (F.col("calls") > 0)).alias("out_rows"),
        F.count_if(inn & (F.col("calls") > 0)).alias("in_rows"))


def ticket_features(tickets: DataFrame, as_of) -> DataFrame:
    """30-day complaint and transfer counts and a 90-day repeat class per postpaid line."""
    d = ts_lit(as_of)
    rows = tickets.where((F.col("service") == "Postpaid") & (F.col("created_at") < d)
                         & (F.col("created_at") >= ts_lit(shift_day(as_of, -90))))
    in30 = F.col("created_at") >= ts_lit(shift_day(as_of, -30))
    topic, kind = clean_upper("topic"), clean_upper("kind")
    per = rows.groupBy("subscriber_id").agg(
        F.count_if(in30 & (topic.isNull() | (topic != "PORTABILIDAD"))).alias("complaints_30d"),
        F.count_if(in30 & (topic == TRANSFERRED_TOPIC)).alias("transferred_30d"),
        *[F.count_if(kind == k).alias(f"_k{i}") for i, k in enumerate(TICKET_KINDS)])
    ks = [F.col(f"_k{i}") for i in range(len(TICKET_KINDS))]
    total = ks[0] + ks[1] + ks[2]
    cls = (F.when(F.greatest(*ks) > 1, "REINCIDENTE").when(total > 1, "RECURRENTE")
           .when(total == 1, "UNICO").otherwise("NINGUNO"))
    return per.select("subscriber_id", "complaints_30d", "transferred_30d", cls.alias("ticket_class"))


def line_ordinal(snapshot: DataFrame, period: int) -> DataFrame:
    """Rank of each live line within its customer by activation time.

    Unknown-customer sentinels (-1, -2), the largest groups, are dropped
    before the per-customer window, which then holds a customer's few lines.
    """
    rows = snapshot.where((F.col("period") == period) & (F.col("movement") != "DESCONEXION"))
    newest = latest(rows, "subscriber_id", ["movement_day", "activated_at", "customer_key"],
                    ["activated_at", "customer_key"])
    known = newest.where(~F.col("customer_key").isin(-1, -2))
    w = Window.partitionBy("customer_key")
    return known.select(
        "subscriber_id", "customer_key",
        F.row_number().over(w.orderBy("activated_at", "subscriber_id")).cast("int").alias("line_rank"),
        F.count(F.lit(1)).over(w).alias("lines"))


def billing_profile(invoices: DataFrame, as_of) -> DataFrame:
    """Bills before as_of: last, mean and total bill, payments and their timeliness."""
    d = ts_lit(as_of)
    paid = F.col("paid_at") < d
    pay = paid & (F.col("payment") < 0)
    return (invoices.where(F.col("billed_at") < d).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.max(F.struct("billed_at", "number", "due"))["due"].alias("last_bill"),
        F.avg("due").alias("mean_bill"), F.sum("due").cast("decimal(18,2)").alias("total_bill"),
        (-F.coalesce(F.sum(F.when(paid, F.col("payment"))), F.lit(0))).cast("decimal(18,2)").alias("paid"),
        F.count_if(pay).alias("payments"),
        F.count_if(pay & (F.col("days_late") == 0)).alias("on_time"),
        F.count_if(pay & (F.col("days_late") > 0)).alias("late")))


def discount_flag(snapshot: DataFrame, products: DataFrame, invoices: DataFrame, period: int) -> DataFrame:
    """Lines whose bill in ``period`` is below their plan price."""
    rows = postpaid_live_rows(snapshot, period).select("subscriber_id", "plan_key")
    prices = products.select(F.col("product_key").alias("plan_key"), F.col("price").alias("plan_price"))
    lo, hi = ts_lit(period_start(period)), ts_lit(shift_day(period_end(period), 1))
    bills = (invoices.where((F.col("billed_at") >= lo) & (F.col("billed_at") < hi))
             .groupBy("subscriber_id").agg(F.sum("due").cast("decimal(18,2)").alias("bill_due")))
    j = dimension_join(rows, prices, "plan_key").join(bills, "subscriber_id", "left")
    return j.select("subscriber_id", "plan_price", "bill_due",
                    (F.col("bill_due").isNotNull() & (F.col("plan_price") > F.col("bill_due")))
                    .cast("int").alias("discounted"))


def at_risk_followup(numbers: DataFrame, snapshot: DataFrame, since_period: int) -> DataFrame:
    """Latest snapshot status of each listed number from ``since_period`` on.

    ``numbers`` has one text column ``msisdn``; entries are reduced to digits
    and lose a dialling prefix before matching.
    """
    listed = numbers.select(digits_msisdn("msisdn").alias("msisdn")).distinct()
    order = (F.when(F.col("movement") == "DESCONEXION", 3).when(F.col("movement") == "ACTIVACION", 2)
             .when(F.col("movement") == "PERMANECE", 1).otherwise(0))
    rows = snapshot.where(F.col("period") >= since_period).join(listed, "msisdn", "left_semi")
    last = latest(rows, "msisdn",
                  ["period", "movement_day", order, "subscriber_id", "service", "status", "movement_type"],
                  ["subscriber_id", "period", "service", "status", "movement", "movement_type"])
    return listed.join(last, "msisdn", "left")


# ---- jobs -------------------------------------------------------------------------

def postpaid_base_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return postpaid_base(t.subscriber_snapshot, t.products, t.sellers, t.customers, as_of)


def churn_labels_next_month_job(spark: SparkSession, root: str, period: int = 202312,
                                cutoff_day: int = 15) -> DataFrame:
    return churn_labels(Tables(spark, root).subscriber_snapshot, period, cutoff_day)


def data_usage_30d_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return data_usage_30d(Tables(spark, root).data_daily, as_of)


def main_network_history_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return main_network_history(t.subscriber_snapshot, t.data_daily, period)


def voice_history_13m_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return voice_history(t.subscriber_snapshot, t.voice_daily, period)


def voice_30d_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return voice_30d(Tables(spark, root).voice_daily, as_of)


def ticket_features_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ticket_features(Tables(spark, root).tickets, as_of)


def line_ordinal_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return line_ordinal(Tables(spark, root).subscriber_snapshot, period)


def billing_profile_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return billing_profile(Tables(spark, root).invoices, as_of)


def discount_flag_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return discount_flag(t.subscriber_snapshot, t.products, t.invoices, period)


def at_risk_followup_job(spark: SparkSession, root: str, since_period: int = 202310) -> DataFrame:
    """Follow up the numbers seen in the market porting log (raw, as reported)."""
    t = Tables(spark, root)
    return at_risk_followup(t.ports.select("msisdn"), t.subscriber_snapshot, since_period)


# ---- DuckDB check SQL for the defaults above --------------------------------

def _std(expr: str) -> str:
    from .porting import standard_carrier_sql
    return standard_carrier_sql(expr)


def _live_rows_sql(period: int) -> str:
    return f"""live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY movement_day DESC, activated_at DESC,
        plan_key DESC, customer_key DESC, seller_key DESC, billing_cycle DESC NULLS LAST,
        origin_carrier DESC NULLS LAST, msisdn) rn
    FROM subscriber_snapshot WHERE period = {period} AND service = 'Postpaid' AND movement <> 'DESCONEXION')
  WHERE rn = 1)"""


_D = DEFAULT_AS_OF.isoformat()
_SIZES = " ".join(f"WHEN regexp_matches(upper(p.name), '\\b{s}\\b') THEN '{s}'" for s in PLAN_SIZES)
_CYC = " ".join(f"WHEN contains(l.billing_cycle, '{c}') THEN '{c}'" for c in CYCLE_DAYS)

POSTPAID_BASE_SQL = f"""
WITH {_live_rows_sql(period_of(DEFAULT_AS_OF))}
SELECT l.subscriber_id, l.customer_key,
  date_diff('microsecond', l.activated_at, TIMESTAMP '{_D} 00:00:00') / 86400000000.0 AS tenure_days,
  CASE WHEN upper(p.commercial_type) IN ('BANDA ANCHA', 'EMPRESAS') THEN upper(p.commercial_type) {_SIZES}
       WHEN contains(upper(p.name), 'INTERNET MOVIL') THEN 'INTERNET MOVIL' ELSE 'OTRO' END AS plan_family,
  CASE {_CYC} ELSE '00' END AS cycle_day, s.channel,
  CASE WHEN upper(trim(c.gender)) IN ('M', 'F') THEN upper(trim(c.gender)) ELSE 'NO CLASIFICADO' END,
  coalesce({_std('l.origin_carrier')}, 'LINEA NUEVA')
FROM live l LEFT JOIN (SELECT * FROM products WHERE kind = 'PLAN') p ON p.product_key = l.plan_key
LEFT JOIN sellers s ON s.seller_key = l.seller_key LEFT JOIN customers c ON c.customer_key = l.customer_key
"""

CHURN_LABELS_NEXT_MONTH_SQL = f"""
WITH {_live_rows_sql(202312)},
x AS (SELECT * FROM subscriber_snapshot WHERE period = 202401 AND service = 'Postpaid' AND movement = 'DESCONEXION'),
f AS (SELECT subscriber_id, movement_type FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY movement_day, movement_type) rn FROM x) WHERE rn = 1),
a AS (SELECT subscriber_id, max(CASE WHEN movement_type = 'CHURN PORTABILIDAD' THEN 1 ELSE 0 END) po,
        max(CASE WHEN movement_day <= DATE '2024-01-15' THEN 1 ELSE 0 END) early FROM x GROUP BY 1)
SELECT l.subscriber_id, CASE WHEN f.subscriber_id IS NULL THEN 0 ELSE 1 END,
  coalesce(f.movement_type, 'PERMANECE'), coalesce(a.po, 0), coalesce(a.early, 0)
FROM live l LEFT JOIN f USING (subscriber_id) LEFT JOIN a USING (subscriber_id)
"""


def _gb_sql(cols: list[str]) -> str:
    s = " + ".join(f"coalesce(CAST({c} AS HUGEINT), 0)" for c in cols)
    return f"sum(round(CAST({s} AS DECIMAL(38,0)) / 1000000000, 2))"


DATA_USAGE_30D_SQL = f"""
SELECT subscriber_id, {_gb_sql(['total_bytes'])}, {_gb_sql(['allied_3g', 'partner_a_3g', 'partner_b_3g', 'partner_c_3g', 'other_3g'])},
  {_gb_sql(['partner_a_3g', 'partner_a_4g', 'partner_b_3g', 'partner_b_4g', 'partner_c_3g', 'partner_c_4g'])},
  {_gb_sql(['own_4g', 'allied_3g', 'allied_4g'])}
FROM data_daily WHERE service = 'Postpaid' AND day >= DATE '{_D}' - INTERVAL 30 DAY AND day < DATE '{_D}'
GROUP BY subscriber_id
"""

_NETS = ", ".join(f"sum(coalesce({c}, 0)) AS {c}" for c in ["total_bytes", *NETWORK_COLUMNS])
_SH = [(lab, f"({c} / tot)") for lab, c in SECONDARY_NETWORKS]
_TOP = "greatest(" + ", ".join(s for _, s in _SH) + ")"
_MAIN = " ".join(f"WHEN {s} = {_TOP} THEN '{lab}'" for lab, s in _SH)
MAIN_NETWORK_HISTORY_SQL = f"""
WITH {_live_rows_sql(DEFAULT_PERIOD)},
m AS (SELECT subscriber_id, year(day) * 100 + month(day) AS mo, {_NETS} FROM data_daily
      WHERE day BETWEEN DATE '{period_start(add_periods(DEFAULT_PERIOD, -13))}' AND DATE '{period_end(add_periods(DEFAULT_PERIOD, -1))}'
      GROUP BY 1, 2 HAVING sum(coalesce(total_bytes, 0)) > 0),
p AS (SELECT subscriber_id, count(*) AS n, avg(total_bytes / 1e9) AS mean_gb, sum(total_bytes) AS tot,
        {", ".join(f"sum({c}) AS {c}" for _, c in SECONDARY_NETWORKS)} FROM m GROUP BY 1)
SELECT l.subscriber_id, CAST(coalesce(p.n, 0) AS INTEGER), p.mean_gb,
  CASE WHEN p.tot IS NULL THEN 'SIN TRAFICO' WHEN {_TOP} < 0.2 THEN 'OWN 4G' {_MAIN} ELSE 'OWN 4G' END
FROM live l LEFT JOIN p USING (subscriber_id)
"""

VOICE_HISTORY_13M_SQL = f"""
WITH {_live_rows_sql(DEFAULT_PERIOD)},
v AS (SELECT * FROM voice_daily WHERE service = 'Postpaid'
      AND day BETWEEN DATE '{period_start(add_periods(DEFAULT_PERIOD, -13))}' AND DATE '{period_end(add_periods(DEFAULT_PERIOD, -1))}'),
p AS (SELECT subscriber_id,
  CAST(sum(CASE WHEN direction = 'SALIENTE' THEN CAST(duration AS DECIMAL(20, 3)) END) AS DOUBLE) / 60 AS om,
  sum(CASE WHEN direction = 'SALIENTE' THEN calls END) AS oc,
  count(DISTINCT CASE WHEN direction = 'SALIENTE' THEN year(day) * 100 + month(day) END) AS omo,
  CAST(sum(CASE WHEN direction = 'ENTRANTE' THEN CAST(duration AS DECIMAL(20, 3)) END) AS DOUBLE) / 60 AS im,
  sum(CASE WHEN direction = 'ENTRANTE' THEN calls END) AS ic,
  count(DISTINCT CASE WHEN direction = 'ENTRANTE' THEN year(day) * 100 + month(day) END) AS imo
  FROM v GROUP BY 1)
SELECT l.subscriber_id, om / nullif(omo, 0), om / nullif(oc, 0), im / nullif(imo, 0), im / nullif(ic, 0)
FROM live l LEFT JOIN p USING (subscriber_id)
"""

VOICE_30D_SQL = f"""
SELECT subscriber_id,
  coalesce(sum(CASE WHEN direction = 'SALIENTE' THEN duration END), 0) / 60,
  coalesce(sum(CASE WHEN direction = 'ENTRANTE' THEN duration END), 0) / 60,
  count(CASE WHEN direction = 'SALIENTE' AND calls > 0 THEN 1 END),
  count(CASE WHEN direction = 'ENTRANTE' AND calls > 0 THEN 1 END)
FROM voice_daily WHERE service = 'Postpaid' AND day >= DATE '{_D}' - INTERVAL 30 DAY AND day < DATE '{_D}'
GROUP BY 1
"""

TICKET_FEATURES_SQL = f"""
WITH t AS (SELECT subscriber_id, created_at, upper(trim(topic)) AS topic, upper(trim(kind)) AS kind FROM tickets
           WHERE service = 'Postpaid' AND created_at < TIMESTAMP '{_D} 00:00:00'
             AND created_at >= TIMESTAMP '{_D} 00:00:00' - INTERVAL 90 DAY),
p AS (SELECT subscriber_id,
  count(CASE WHEN created_at >= TIMESTAMP '{_D} 00:00:00' - INTERVAL 30 DAY AND (topic IS NULL OR topic <> 'PORTABILIDAD') THEN 1 END) c30,
  count(CASE WHEN created_at >= TIMESTAMP '{_D} 00:00:00' - INTERVAL 30 DAY AND topic = '{TRANSFERRED_TOPIC}' THEN 1 END) t30,
  count(CASE WHEN kind = 'QUEJA' THEN 1 END) k0, count(CASE WHEN kind = 'PETICIÓN' THEN 1 END) k1,
  count(CASE WHEN kind = 'CONSULTAS' THEN 1 END) k2 FROM t GROUP BY 1)
SELECT subscriber_id, c30, t30,
  CASE WHEN greatest(k0, k1, k2) > 1 THEN 'REINCIDENTE' WHEN k0 + k1 + k2 > 1 THEN 'RECURRENTE'
       WHEN k0 + k1 + k2 = 1 THEN 'UNICO' ELSE 'NINGUNO' END
FROM p
"""

LINE_ORDINAL_SQL = f"""
WITH n AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY movement_day DESC, activated_at DESC,
                               customer_key DESC) rn
  FROM subscriber_snapshot WHERE period = {DEFAULT_PERIOD} AND movement <> 'DESCONEXION') WHERE rn = 1
  AND customer_key NOT IN (-1, -2))
SELECT subscriber_id, customer_key,
  CAST(row_number() OVER (PARTITION BY customer_key ORDER BY activated_at, subscriber_id) AS INTEGER),
  count(*) OVER (PARTITION BY customer_key)
FROM n
"""

BILLING_PROFILE_SQL = f"""
WITH i AS (SELECT * FROM invoices WHERE billed_at < TIMESTAMP '{_D} 00:00:00'),
l AS (SELECT subscriber_id, due FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id
        ORDER BY billed_at DESC, number DESC) rn FROM i) WHERE rn = 1)
SELECT i.subscriber_id, count(*), any_value(l.due), avg(i.due), sum(i.due),
  -coalesce(sum(CASE WHEN paid_at < TIMESTAMP '{_D} 00:00:00' THEN payment END), 0),
  count(CASE WHEN paid_at < TIMESTAMP '{_D} 00:00:00' AND payment < 0 THEN 1 END),
  count(CASE WHEN paid_at < TIMESTAMP '{_D} 00:00:00' AND payment < 0 AND days_late = 0 THEN 1 END),
  count(CASE WHEN paid_at < TIMESTAMP '{_D} 00:00:00' AND payment < 0 AND days_late > 0 THEN 1 END)
FROM i JOIN l USING (subscriber_id) GROUP BY i.subscriber_id
"""

DISCOUNT_FLAG_SQL = f"""
WITH {_live_rows_sql(DEFAULT_PERIOD)},
b AS (SELECT subscriber_id, sum(due) AS bill_due FROM invoices
      WHERE billed_at >= TIMESTAMP '{period_start(DEFAULT_PERIOD)} 00:00:00'
        AND billed_at < TIMESTAMP '{shift_day(period_end(DEFAULT_PERIOD), 1)} 00:00:00' GROUP BY 1)
SELECT l.subscriber_id, p.price, b.bill_due,
  CASE WHEN b.bill_due IS NOT NULL AND p.price > b.bill_due THEN 1 ELSE 0 END
FROM live l LEFT JOIN products p ON p.product_key = l.plan_key LEFT JOIN b USING (subscriber_id)
"""

_DIG = "regexp_replace(msisdn, '[^0-9]', '', 'g')"
AT_RISK_FOLLOWUP_SQL = f"""
WITH n AS (SELECT DISTINCT CASE WHEN length({_DIG}) = 12 AND starts_with({_DIG}, '57') THEN substr({_DIG}, 3)
                           ELSE {_DIG} END AS msisdn FROM ports),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY period DESC, movement_day DESC,
        CASE movement WHEN 'DESCONEXION' THEN 3 WHEN 'ACTIVACION' THEN 2 WHEN 'PERMANECE' THEN 1 ELSE 0 END DESC,
        subscriber_id DESC, service DESC, status DESC, movement_type DESC) rn
      FROM subscriber_snapshot WHERE period >= 202310) WHERE rn = 1)
SELECT n.msisdn, r.subscriber_id, r.period, r.service, r.status, r.movement, r.movement_type
FROM n LEFT JOIN r USING (msisdn)
"""
