"""Declared schemas of the subscriber warehouse tables.

Every read goes through these, so a feed whose columns or types drift fails
at load time instead of producing silently wrong features.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sellers": _s(
        ("seller_key", T.LongType()), ("channel", T.StringType()), ("subchannel", T.StringType()),
        ("region", T.StringType()), ("city", T.StringType()), ("store", T.StringType()),
        ("dealer", T.StringType())),
    "products": _s(
        ("product_key", T.LongType()), ("kind", T.StringType()), ("code", T.StringType()),
        ("name", T.StringType()), ("commercial_type", T.StringType()), ("service", T.StringType()),
        ("price", MONEY), ("duration_days", T.IntegerType())),
    "subscriber_snapshot": _s(
        ("period", T.IntegerType()), ("subscriber_id", T.LongType()), ("msisdn", T.StringType()),
        ("service", T.StringType()), ("status", T.StringType()), ("movement", T.StringType()),
        ("movement_type", T.StringType()), ("movement_day", T.DateType()), ("activated_at", TS),
        ("deactivated_at", TS), ("origin_carrier", T.StringType()),
        ("destination_carrier", T.StringType()), ("customer_key", T.LongType()),
        ("seller_key", T.LongType()), ("plan_key", T.LongType()), ("billing_cycle", T.StringType()),
        ("revenue", MONEY), ("sim", T.StringType()), ("segment", T.StringType())),
    "customers": _s(
        ("customer_key", T.LongType()), ("account_id", T.StringType()),
        ("national_id", T.StringType()), ("name", T.StringType()), ("email", T.StringType()),
        ("gender", T.StringType()), ("age", T.IntegerType()), ("city", T.StringType()),
        ("department", T.StringType())),
    "topups": _s(
        ("topup_id", T.LongType()), ("subscriber_id", T.LongType()), ("service", T.StringType()),
        ("period", T.IntegerType()), ("topup_at", TS), ("amount", MONEY),
        ("channel", T.StringType())),
    "bundles": _s(
        ("bundle_id", T.LongType()), ("subscriber_id", T.LongType()), ("service", T.StringType()),
        ("name", T.StringType()), ("bought_at", TS), ("expires_at", TS), ("price", MONEY),
        ("channel", T.StringType())),
    "quality_scores": _s(
        ("subscriber_id", T.LongType()), ("period", T.IntegerType()), ("score_date", T.DateType()),
        ("prediction", T.IntegerType()), ("probability", T.IntegerType()),
        ("activation_day", T.DateType()), ("seller_key", T.LongType()), ("channel", T.StringType()),
        ("subchannel", T.StringType()), ("store", T.StringType()), ("dealer", T.StringType())),
    "voice_daily": _s(
        ("subscriber_id", T.LongType()), ("service", T.StringType()), ("day", T.DateType()),
        ("direction", T.StringType()), ("calls", T.LongType()), ("duration", T.DoubleType()),
        ("normal_calls", T.LongType()), ("failed_calls", T.LongType())),
    "data_daily": _s(
        ("subscriber_id", T.LongType()), ("service", T.StringType()), ("day", T.DateType()),
        ("total_bytes", T.LongType()), ("own_4g", T.LongType()), ("allied_3g", T.LongType()),
        ("allied_4g", T.LongType()), ("partner_a_3g", T.LongType()), ("partner_a_4g", T.LongType()),
        ("partner_b_3g", T.LongType()), ("partner_b_4g", T.LongType()),
        ("partner_c_3g", T.LongType()), ("partner_c_4g", T.LongType()), ("other_3g", T.LongType())),
    "ports": _s(
        ("port_id", T.LongType()), ("msisdn", T.StringType()), ("ported_at", TS),
        ("donor", T.StringType()), ("recipient", T.StringType())),
    "invoices": _s(
        ("subscriber_id", T.LongType()), ("number", T.IntegerType()), ("billed_at", TS),
        ("paid_at", TS), ("due", MONEY), ("payment", MONEY), ("balance", MONEY),
        ("days_late", T.IntegerType()), ("state", T.StringType())),
    "tickets": _s(
        ("ticket_id", T.LongType()), ("subscriber_id", T.LongType()), ("service", T.StringType()),
        ("created_at", TS), ("kind", T.StringType()), ("topic", T.StringType()),
        ("notes", T.StringType())),
    "rival_calls": _s(
        ("subscriber_id", T.LongType()), ("service", T.StringType()), ("day", T.DateType()),
        ("carrier", T.StringType()), ("seconds", T.LongType())),
    "number_contacts": _s(
        ("msisdn", T.StringType()), ("kind", T.StringType()), ("contact_at", TS),
        ("loaded_day", T.DateType()), ("topic", T.StringType())),
    "line_records": _s(
        ("subscriber_id", T.LongType()), ("kind", T.StringType()), ("service", T.StringType()),
        ("period", T.IntegerType()), ("value", T.StringType()), ("probability", T.DoubleType()),
        ("high_risk", T.IntegerType()), ("partner_id", T.LongType()), ("active", T.IntegerType())),
    "port_requests": _s(
        ("msisdn", T.StringType()), ("kind", T.StringType()), ("period", T.IntegerType()),
        ("created_at", TS), ("effective_at", TS), ("state", T.StringType())),
}

# The ten network byte columns of data_daily, in table order.
NETWORK_COLUMNS = ["own_4g", "allied_3g", "allied_4g", "partner_a_3g", "partner_a_4g",
                   "partner_b_3g", "partner_b_4g", "partner_c_3g", "partner_c_4g", "other_3g"]
