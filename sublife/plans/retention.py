"""Keeping postpaid lines: attraction by rivals, account flags, porting intent, and the monthly at-risk list.

Every block has one row per line or number.  The at-risk list learns from
past months with the same blocks that it scores with.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import add_periods, date_lit, period_end, period_of, periods_between, shift_day, ts_lit
from ..functions.text import HOME_CARRIER, clean_msisdn, clean_upper, standard_carrier
from ..ml.models import model_path, save_model, train_forest
from ..operators.joins import assemble, dimension_join
from ..operators.windows import assign_batches, latest
from ..session import checkpoint_dir, table_path
from ..sources.sinks import overwrite_partitions
from ..sources.tables import Tables
from . import postpaid as pp
from .porting import standard_carrier_sql

AS_OF = dt.date(2024, 1, 20)
PERIOD = 202401
HIGH_RISK = 0.85
LIVE_ORDERS = ["Complete", "Waiting broadcast", "Order Scheduling"]
#: Stored credit-bureau class and its short name; anything else is NA.
CREDIT_CLASSES = {"01 Riesgo Bajo": "BAJO", "02 Riesgo Medio": "MEDIO", "03 Riesgo Medio-Alto": "MEDIO-ALTO",
                  "04 Riesgo Alto": "ALTO", "05 Riesgo Alto Restringido": "ALTO", "Sin Buro": "SIN RIESGO"}
DERIVED = ["months_active", "usage_change", "usage_dropped", "attracted", "gb_value", "gb_value_hist",
           "gb_value_change", "spent"]
RISK_FEATURES = DERIVED + [
    "price", "total_gb", "mean_gb", "ported_in", "out_minutes", "in_minutes", "complaints_30d", "transferred_30d",
    "bills", "payments", "late", "last_bill", "rival_calls", "rival_minutes", "offer_sms", "all_sms",
    "bought_device", "paired_offer", "asked_pin"]


def competitor_exposure(snapshot: DataFrame, calls: DataFrame, contacts: DataFrame, as_of, days: int = 30,
                        seconds: int = 120) -> DataFrame:
    """Calls with rivals and SMS of each live postpaid line over the last ``days``.

    Calls last at least ``seconds``; the home carrier and unnamed carriers are
    no rivals.  An SMS counts on the day it was loaded, up to as_of, and
    repeated rows of one SMS count once.
    """
    lines = pp.postpaid_live_rows(snapshot, period_of(as_of)).select("subscriber_id", clean_msisdn("msisdn").alias("msisdn"))
    since = date_lit(shift_day(as_of, -days))
    rivals = (calls.where((F.col("service") == "Postpaid") & (F.col("seconds") >= seconds) & (F.col("day") >= since)
                          & (F.col("day") < date_lit(as_of)) & (standard_carrier("carrier") != HOME_CARRIER))
              .groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("rival_calls"), F.sum("seconds").alias("_seconds"),
                                            F.max("day").alias("last_rival_call")))
    sms = (contacts.where((F.col("kind") == "SMS") & F.col("loaded_day").between(since, date_lit(as_of))).distinct()
           .groupBy(clean_msisdn("msisdn").alias("msisdn"))
           .agg(F.count_if(clean_upper("topic") == "OFERTA").alias("offer_sms"), F.count(F.lit(1)).alias("all_sms")))
    minutes = F.coalesce(F.col("_seconds"), F.lit(0)) / 60
    return (lines.join(rivals, "subscriber_id", "left").join(sms, "msisdn", "left")
            .select("subscriber_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["rival_calls"]],
                    minutes.alias("rival_minutes"), _ratio(minutes, F.col("rival_calls")).alias("rival_minutes_per_call"),
                    "last_rival_call", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["offer_sms", "all_sms"]]))


def account_flags(snapshot: DataFrame, records: DataFrame, period: int) -> DataFrame:
    """Early-churn risk, recent device, credit class and paired offer of each live postpaid line of a month.

    A line scored twice in the month is at risk if either score says so; an
    offer flags both of its lines.
    """
    sides = F.when(F.col("kind") == "PAREO", F.array("subscriber_id", "partner_id")).otherwise(F.array("subscriber_id"))
    rows = records.where(F.col("period") <= period).withColumn("subscriber_id", F.explode(sides))
    postpaid = F.col("service") == "Postpaid"

    def any_row(condition: Column) -> Column:
        return F.max(F.coalesce(condition, F.lit(False)).cast("int"))

    flags = rows.groupBy("subscriber_id").agg(
        any_row((F.col("kind") == "RIESGO") & (F.col("period") == period) & (F.col("probability") > HIGH_RISK)).alias("early_churn"),
        any_row((F.col("kind") == "EQUIPO") & postpaid & (F.col("period") >= add_periods(period, -6))).alias("bought_device"),
        F.max(F.when((F.col("kind") == "BURO") & postpaid, F.struct("period", "value")))["value"].alias("_credit"),
        any_row(F.col("kind") == "PAREO").alias("paired_offer"))
    credit = reduce(lambda c, kv: c.when(F.col("_credit") == kv[0], kv[1]), CREDIT_CLASSES.items(), F.when(F.lit(False), ""))
    return pp.base_lines(snapshot, period).join(flags, "subscriber_id", "left").select(
        "subscriber_id", F.coalesce("early_churn", F.lit(0)).alias("early_churn"),
        F.coalesce("bought_device", F.lit(0)).alias("bought_device"), credit.otherwise("NA").alias("credit_class"),
        F.coalesce("paired_offer", F.lit(0)).alias("paired_offer"))


def port_intent(requests: DataFrame, as_of, days: int = 60) -> DataFrame:
    """The latest porting PIN of each number in the last ``days``, and live port orders before and after it.

    Orders are those of as_of's month and the one before, created up to as_of.
    """
    m, end = period_of(as_of), ts_lit(shift_day(as_of, 1))
    known = requests.where(F.col("created_at") < end).withColumn("msisdn", clean_msisdn("msisdn"))
    pins = (known.where((F.col("kind") == "PIN") & (F.col("created_at") >= ts_lit(shift_day(as_of, -days))))
            .groupBy("msisdn").agg(F.max("created_at").alias("pin_at")))
    orders = (known.where((F.col("kind") == "ORDEN") & F.col("state").isin(LIVE_ORDERS)
                          & F.col("period").between(add_periods(m, -1), m)).select("msisdn", "created_at"))
    before = F.col("created_at") < F.col("pin_at")
    return (pins.join(orders, "msisdn", "left").groupBy("msisdn", "pin_at")
            .agg(F.max(F.coalesce(before, F.lit(False)).cast("int")).alias("order_before"),
                 F.max(F.coalesce(~before, F.lit(False)).cast("int")).alias("order_followed"),
                 F.min(F.when(~before, F.datediff("created_at", "pin_at"))).alias("days_to_order")))


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double; 0 where b is 0 or either is missing."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def derived_features(t: Tables, as_of, monthly: DataFrame | None = None) -> DataFrame:
    """Each live postpaid line with its number, plan price, data use and exposure to rivals, and what follows from them.

    The change of use against its history, the data received for the daily
    price, and the money spent so far.  A missing input and a division by
    zero give 0.
    """
    m = period_of(as_of)
    rows = pp.postpaid_live_rows(t.subscriber_snapshot, m).select("subscriber_id", "msisdn", "activated_at", "origin_carrier", "plan_key")
    lines = dimension_join(rows, t.products.select(F.col("product_key").alias("plan_key"), "price"), "plan_key")
    lines = assemble(lines, [
        pp.data_usage_30d(t.data_daily, as_of).select("subscriber_id", "total_gb"),
        pp.main_network_history(t.subscriber_snapshot, t.data_daily, m, monthly=monthly).select("subscriber_id", "mean_gb"),
        competitor_exposure(t.subscriber_snapshot, t.rival_calls, t.number_contacts, as_of)], "subscriber_id")
    return with_derived(lines, F.datediff(date_lit(as_of), "activated_at"))


def with_derived(lines: DataFrame, days: Column) -> DataFrame:
    """Add the derived features to lines with price, total_gb, mean_gb, all_sms and rival_calls, ``days`` after activation."""
    lines = lines.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("price", "total_gb", "mean_gb")})
    gb, hist, daily = F.col("total_gb"), F.col("mean_gb"), F.col("price") / 30
    return lines.withColumns({
        "months_active": F.round(days / 30, 1),
        "usage_change": _ratio(gb - hist, hist),
        "attracted": ((F.col("all_sms") >= 1) & (F.col("rival_calls") >= 1)).cast("int"),
        "gb_value": _ratio(gb, daily), "gb_value_hist": _ratio(hist, daily),
    }).withColumns({
        "usage_dropped": (F.col("usage_change") < 0).cast("int"),
        "gb_value_change": F.col("gb_value") - F.col("gb_value_hist"),
        "spent": F.col("price") * F.col("months_active"),
    })


def risk_features(t: Tables, as_of, monthly: DataFrame | None = None) -> DataFrame:
    """Features of the live postpaid lines that a retention campaign may call.

    Lines at early-churn risk and lines with a live port order are left to
    other teams.
    """
    m = period_of(as_of)
    intent = port_intent(t.port_requests, as_of)
    lines = derived_features(t, as_of, monthly).withColumns({
        "number": clean_msisdn("msisdn"), "ported_in": F.col("origin_carrier").isNotNull().cast("int")})
    lines = lines.join(intent.withColumnRenamed("msisdn", "number"), "number", "left")
    lines = assemble(lines, [
        account_flags(t.subscriber_snapshot, t.line_records, m), pp.voice_30d(t.voice_daily, as_of),
        pp.ticket_features(t.tickets, as_of), pp.billing_profile(t.invoices, as_of)], "subscriber_id")
    lines = (lines.where("early_churn = 0 and coalesce(order_before, 0) = 0 and coalesce(order_followed, 0) = 0")
             .withColumn("asked_pin", F.col("pin_at").isNotNull().cast("int")))
    return lines.select("subscriber_id", "msisdn", F.lit(m).alias("period"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RISK_FEATURES])


def postpaid_risk_list(t: Tables, period: int, train_periods: Sequence[int], version: str,
                       models_dir: str | None = None) -> DataFrame:
    """(subscriber_id, msisdn, probability, rank, period): who is likely to port out next month, most likely first.

    A forest learns from the lines of ``train_periods`` and whether they
    ported out in the month after; it is saved under ``version``.
    """
    checkpoint_dir(t.spark)
    # All months share one pass over the traffic history.
    months = [*train_periods, period]
    monthly = pp.monthly_networks(t.data_daily, add_periods(min(months), -13), add_periods(max(months), -1)).select(
        "subscriber_id", "month", "total_bytes", *(c for _, c in pp.SECONDARY_NETWORKS)).checkpoint()
    past = [risk_features(t, period_end(p), monthly).join(
        pp.churn_labels(t.subscriber_snapshot, p).select("subscriber_id", F.col("port_out").alias("label")), "subscriber_id")
        for p in train_periods]
    # A fixed place for every row makes the forest's random draws repeatable.
    places = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    train = (reduce(DataFrame.unionByName, past).repartition(places, "subscriber_id")
             .sortWithinPartitions("subscriber_id", "period").checkpoint())
    model = train_forest(train, RISK_FEATURES)
    save_model(model, model_path(t.spark, t.own_name("postpaid_risk"), version, models_dir))
    scored = model.transform(risk_features(t, period_end(period), monthly)).select(
        "subscriber_id", "msisdn", "period", vector_to_array("probability")[1].alias("probability"))
    ranked = assign_batches(scored.withColumn("_falling", -F.col("probability")), ["_falling", "subscriber_id"], row_col="rank")
    return ranked.select("subscriber_id", "msisdn", "probability", "rank", "period")


# ---- jobs -------------------------------------------------------------------------

def competitor_exposure_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return competitor_exposure(t.subscriber_snapshot, t.rival_calls, t.number_contacts, as_of)


def account_flags_job(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return account_flags(t.subscriber_snapshot, t.line_records, period)


def port_intent_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return port_intent(Tables(spark, root).port_requests, as_of)


def postpaid_derived_features_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return derived_features(Tables(spark, root), as_of).select("subscriber_id", *DERIVED)


def postpaid_risk_list_job(spark: SparkSession, root: str, period: int = PERIOD, train_periods: Sequence[int] | None = None,
                           model_version: str = "v1", out_dir: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Write the month's at-risk list, replacing an earlier one; six months are learned from unless named."""
    t = Tables(spark, root)
    months = train_periods or periods_between(add_periods(period, -6), add_periods(period, -1))
    out = postpaid_risk_list(t, period, months, model_version, models_dir)
    return overwrite_partitions(out, table_path(spark, t.own_name("postpaid_risk_list"), out_dir), ["period"],
                                F.col("period") == period).drop("period")


# ---- the same results in SQL --------------------------------------------------------

_D = f"DATE '{AS_OF}'"


def _number_sql(c: str) -> str:
    return f"CASE WHEN length(trim({c})) = 12 AND trim({c}) LIKE '57%' THEN substr(trim({c}), 3) ELSE trim({c}) END"


COMPETITOR_EXPOSURE_SQL = f"""
WITH {pp._live_rows_sql(PERIOD)},
r AS (SELECT subscriber_id, count(*) AS n, sum(seconds) / 60 AS minutes, max(day) AS last_day FROM rival_calls
      WHERE service = 'Postpaid' AND seconds >= 120 AND day >= {_D} - INTERVAL 30 DAY AND day < {_D}
        AND {standard_carrier_sql('carrier')} <> '{HOME_CARRIER}' GROUP BY 1),
s AS (SELECT {_number_sql('msisdn')} AS number, count(*) FILTER (upper(trim(topic)) = 'OFERTA') AS offers, count(*) AS n
      FROM (SELECT DISTINCT * FROM number_contacts WHERE kind = 'SMS' AND loaded_day BETWEEN {_D} - INTERVAL 30 DAY AND {_D})
      GROUP BY 1)
SELECT subscriber_id, coalesce(r.n, 0), coalesce(minutes, 0), coalesce(minutes / r.n, 0), last_day,
       coalesce(offers, 0), coalesce(s.n, 0)
FROM live l LEFT JOIN r USING (subscriber_id) LEFT JOIN s ON s.number = {_number_sql('l.msisdn')}
"""

_CREDIT = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CREDIT_CLASSES.items())
ACCOUNT_FLAGS_SQL = f"""
WITH {pp._live_rows_sql(PERIOD)},
b AS (SELECT subscriber_id, arg_max(coalesce(value, ''), (period, coalesce(value, ''))) AS value FROM line_records
      WHERE kind = 'BURO' AND service = 'Postpaid' AND period <= {PERIOD} GROUP BY 1)
SELECT subscriber_id,
  CAST(subscriber_id IN (SELECT subscriber_id FROM line_records WHERE kind = 'RIESGO' AND period = {PERIOD} AND probability > {HIGH_RISK}) AS INT),
  CAST(subscriber_id IN (SELECT subscriber_id FROM line_records WHERE kind = 'EQUIPO' AND service = 'Postpaid'
                         AND period BETWEEN {add_periods(PERIOD, -6)} AND {PERIOD}) AS INT),
  CASE b.value {_CREDIT} ELSE 'NA' END,
  CAST(EXISTS (SELECT 1 FROM line_records r WHERE kind = 'PAREO' AND r.period <= {PERIOD}
               AND (r.subscriber_id = l.subscriber_id OR r.partner_id = l.subscriber_id)) AS INT)
FROM live l LEFT JOIN b USING (subscriber_id)
"""

PORT_INTENT_SQL = f"""
WITH q AS (SELECT *, {_number_sql('msisdn')} AS number FROM port_requests WHERE created_at < {_D} + INTERVAL 1 DAY),
p AS (SELECT number, max(created_at) AS pin_at FROM q WHERE kind = 'PIN' AND created_at >= {_D} - INTERVAL 60 DAY GROUP BY 1),
o AS (SELECT number, created_at FROM q WHERE kind = 'ORDEN' AND period BETWEEN {add_periods(PERIOD, -1)} AND {PERIOD}
      AND state IN ('Complete', 'Waiting broadcast', 'Order Scheduling'))
SELECT p.number, pin_at, CAST(count(*) FILTER (created_at < pin_at) > 0 AS INT), CAST(count(*) FILTER (created_at >= pin_at) > 0 AS INT),
       min(date_diff('day', pin_at, created_at)) FILTER (created_at >= pin_at)
FROM p LEFT JOIN o USING (number) GROUP BY 1, 2
"""

POSTPAID_DERIVED_FEATURES_SQL = f"""
WITH u AS ({pp.DATA_USAGE_30D_SQL}), h AS ({pp.MAIN_NETWORK_HISTORY_SQL}), e AS ({COMPETITOR_EXPOSURE_SQL}),
{pp._live_rows_sql(PERIOD)},
i AS (SELECT l.subscriber_id, round(date_diff('day', l.activated_at, {_D}) / 30, 1) AS months,
        coalesce(CAST(u.gb AS DOUBLE), 0) AS gb, coalesce(h.hist, 0) AS hist, coalesce(CAST(p.price AS DOUBLE), 0) AS price,
        CAST(e.sms >= 1 AND e.calls >= 1 AS INT) AS attracted
      FROM live l LEFT JOIN u AS u(subscriber_id, gb) USING (subscriber_id)
      LEFT JOIN h AS h(subscriber_id, n, hist) USING (subscriber_id)
      LEFT JOIN e AS e(subscriber_id, calls, minutes, per_call, last_day, offers, sms) USING (subscriber_id)
      LEFT JOIN products p ON p.product_key = l.plan_key)
SELECT subscriber_id, months, coalesce((gb - hist) / nullif(hist, 0), 0), CAST(hist > 0 AND gb < hist AS INT), attracted,
  coalesce(gb / nullif(price / 30, 0), 0), coalesce(hist / nullif(price / 30, 0), 0),
  coalesce((gb - hist) / nullif(price / 30, 0), 0), price * months
FROM i
"""
