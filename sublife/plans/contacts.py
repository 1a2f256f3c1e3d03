"""Contact lists for campaigns, exported as delimited files with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import add_periods, period_end, period_start, shift_day, ts_lit
from ..operators.joins import dimension_join
from ..session import table_path
from ..sources.sinks import write_csv
from ..sources.tables import Tables

PERIOD = 202401
ONLINE = ("DIGITAL",)


def _named(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return dimension_join(lines, customers.select("customer_key", F.trim("name").alias("name"), "email"), "customer_key")


def online_activations(snapshot: DataFrame, sellers: DataFrame, customers: DataFrame, records: DataFrame, period: int,
                       channels: Sequence[str] = ONLINE) -> DataFrame:
    """Lines activated online in a month, one row for each device that the line bought up to then, or one without."""
    online = sellers.where(F.col("channel").isin(list(channels))).select("seller_key")
    lines = (snapshot.where((F.col("period") == period) & (F.col("movement") == "ACTIVACION"))
             .join(online, "seller_key", "left_semi"))
    bought = (records.where((F.col("kind") == "EQUIPO") & (F.col("period") <= period) & F.col("value").isNotNull())
              .select("subscriber_id", F.col("value").alias("product")).distinct())
    return (_named(lines, customers).join(bought, "subscriber_id", "left")
            .select("subscriber_id", "service", "msisdn", "name", "email", "product").distinct())


def app_users(snapshot: DataFrame, contacts: DataFrame, customers: DataFrame, period: int, first_day, last_day) -> DataFrame:
    """Lines of a month whose numbers logged in to the app from ``first_day`` to ``last_day``.

    A login's number follows a dialling prefix of two characters.
    """
    logins = (contacts.where((F.col("kind") == "APP") & (F.col("contact_at") >= ts_lit(first_day))
                             & (F.col("contact_at") < ts_lit(shift_day(last_day, 1))))
              .select(F.expr("substring(msisdn, 3)").alias("msisdn")))
    lines = snapshot.where(F.col("period") == period).join(logins, "msisdn", "left_semi")
    return _named(lines, customers).select("subscriber_id", "msisdn", "sim", "service", "movement", "name", "email").distinct()


def contact_list_online_activations_job(spark: SparkSession, root: str, period: int = PERIOD,
                                        channels: Sequence[str] = ONLINE, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out = online_activations(t.subscriber_snapshot, t.sellers, t.customers, t.line_records, period, channels)
    write_csv(out, f"{table_path(spark, t.own_name('contact_list_online_activations'), out_dir)}/period={period}")
    return out


def contact_list_app_users_job(spark: SparkSession, root: str, period: int = PERIOD, first_day=None, last_day=None,
                               out_dir: str | None = None) -> DataFrame:
    """Logins are those of the month after ``period`` unless days are given: then ``period`` is the newest full snapshot."""
    t, after = Tables(spark, root), add_periods(period, 1)
    out = app_users(t.subscriber_snapshot, t.number_contacts, t.customers, period,
                    first_day or period_start(after), last_day or period_end(after))
    write_csv(out, f"{table_path(spark, t.own_name('contact_list_app_users'), out_dir)}/period={period}")
    return out


CONTACT_LIST_ONLINE_ACTIVATIONS_SQL = f"""
SELECT DISTINCT s.subscriber_id, s.service, s.msisdn, trim(c.name), c.email, r.value
FROM subscriber_snapshot s JOIN sellers v ON v.seller_key = s.seller_key AND v.channel = 'DIGITAL'
LEFT JOIN customers c USING (customer_key)
LEFT JOIN line_records r ON r.subscriber_id = s.subscriber_id AND r.kind = 'EQUIPO' AND r.period <= {PERIOD} AND r.value IS NOT NULL
WHERE s.period = {PERIOD} AND s.movement = 'ACTIVACION'
"""

CONTACT_LIST_APP_USERS_SQL = f"""
SELECT DISTINCT s.subscriber_id, s.msisdn, s.sim, s.service, s.movement, trim(c.name), c.email
FROM subscriber_snapshot s LEFT JOIN customers c USING (customer_key)
WHERE s.period = {PERIOD} AND s.msisdn IN (
  SELECT substr(msisdn, 3) FROM number_contacts
  WHERE kind = 'APP' AND CAST(contact_at AS DATE) BETWEEN DATE '{period_start(add_periods(PERIOD, 1))}' AND DATE '{period_end(add_periods(PERIOD, 1))}')
"""
