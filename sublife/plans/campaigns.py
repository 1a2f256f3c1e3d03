"""Results of call campaigns: who was reached, and who moved to postpaid afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_msisdn, clean_upper
from ..operators.joins import asof_forward
from ..sources.tables import Tables

#: Hours within which a login to the app counts as an answer.
ANSWER_HOURS = 168


def campaign_conversion(contacts: DataFrame, snapshot: DataFrame, days: int = 30) -> DataFrame:
    """Calls, numbers called, numbers reached and migrations to postpaid within ``days`` of an answered call.

    A text message stands for a call and its topic for the campaign; a login to the
    app soon after it is an answer.  Each call meets only the next login and the next migration.
    """
    number = clean_msisdn("msisdn").alias("number")
    calls = (contacts.where("kind = 'SMS'").select(clean_upper("topic").alias("campaign"), number, "contact_at")
             .where("campaign <> '' AND contact_at IS NOT NULL").distinct())
    logins = contacts.where("kind = 'APP'").select(number, F.col("contact_at").alias("login_at")).distinct()
    moves = (snapshot.where("service = 'Postpaid' AND movement_type = 'GROSS MIGRACION'")
             .select(number, F.col("activated_at").alias("moved_at")).distinct())

    def within(time: str, hours: int):
        return F.col(time) <= F.col("contact_at") + F.make_dt_interval(hours=F.lit(hours))

    answered = (asof_forward(calls.select("number", "contact_at").distinct(), logins, "number", "contact_at", "login_at")
                .where(within("login_at", ANSWER_HOURS)))
    moved = asof_forward(answered.select("number", "contact_at"), moves, "number", "contact_at", "moved_at")
    results = moved.select("number", "contact_at", F.lit(True).alias("answered"),
                           F.coalesce(within("moved_at", 24 * days), F.lit(False)).alias("moved"))
    numbers = (calls.join(results, ["number", "contact_at"], "left").groupBy("campaign", "number")
               .agg(F.count(F.lit(1)).alias("calls"), F.max("answered").alias("answered"), F.max("moved").alias("moved")))
    found = numbers.groupBy("campaign").agg(F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("numbers"),
                                            F.count_if("answered").alias("reached"), F.count_if("moved").alias("migrated"))
    return found.withColumn("rate", F.try_divide(F.col("migrated").cast("double"), F.col("reached").cast("double")))


def campaign_conversion_job(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return campaign_conversion(t.number_contacts, t.subscriber_snapshot, days)


_NUMBER = "CASE WHEN length(trim(msisdn)) = 12 AND trim(msisdn) LIKE '57%' THEN substr(trim(msisdn), 3) ELSE trim(msisdn) END AS number"

CAMPAIGN_CONVERSION_SQL = f"""
WITH c AS (SELECT DISTINCT upper(trim(topic)) AS campaign, {_NUMBER}, contact_at FROM number_contacts
  WHERE kind = 'SMS' AND trim(topic) <> ''),
a AS (SELECT DISTINCT {_NUMBER}, contact_at AS login_at FROM number_contacts WHERE kind = 'APP'),
m AS (SELECT DISTINCT {_NUMBER}, activated_at FROM subscriber_snapshot WHERE service = 'Postpaid' AND movement_type = 'GROSS MIGRACION'),
r AS (SELECT DISTINCT c.* FROM c JOIN a ON a.number = c.number AND a.login_at BETWEEN c.contact_at AND c.contact_at + INTERVAL 168 HOUR),
v AS (SELECT campaign, count(DISTINCT r.number) AS migrated FROM r JOIN m
  ON m.number = r.number AND m.activated_at BETWEEN r.contact_at AND r.contact_at + INTERVAL 720 HOUR GROUP BY 1),
n AS (SELECT campaign, count(DISTINCT number) AS reached FROM r GROUP BY 1)
SELECT campaign, count(*), count(DISTINCT number), coalesce(any_value(reached), 0), coalesce(any_value(migrated), 0),
  coalesce(any_value(migrated), 0) / any_value(reached)
FROM c LEFT JOIN n USING (campaign) LEFT JOIN v USING (campaign) GROUP BY 1
"""
