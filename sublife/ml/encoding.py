"""Unsmoothed target (mean) encoding of categorical columns, fitted on training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_target_encoding(df: DataFrame, cols: Sequence[str], target: str,
                        train_col: str = "in_train") -> DataFrame:
    """(column_name, value, train_rows, encoding) for every value seen anywhere.

    encoding = mean of ``target`` over training rows with that value; values
    never seen in training get the overall training mean.  Null is a value of
    its own.  One pass: the columns are stacked into (column_name, value).
    """
    stacked = df.select(F.col(train_col).alias("_train"), F.col(target).cast("double").alias("_y"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("string").alias("value")) for c in cols]))
                        .alias("_cv")).select("_train", "_y", "_cv.*")
    is_train = F.col("_train") == 1
    per = stacked.groupBy("column_name", "value").agg(
        F.count_if(is_train).alias("train_rows"), F.avg(F.when(is_train, F.col("_y"))).alias("_mean"),
        F.sum(F.when(is_train, F.col("_y"))).alias("_sum"))
    # Every column splits the training rows into its values, so the overall
    # training mean is a window over that column's (small) value table.
    col = Window.partitionBy("column_name")
    overall = F.sum("_sum").over(col) / F.sum("train_rows").over(col)
    return per.select("column_name", "value", "train_rows", F.coalesce("_mean", overall).alias("encoding"))


def apply_target_encoding(df: DataFrame, encoding: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each categorical column by its encoding (null-safe value match)."""
    out = df
    for c in cols:
        enc = encoding.where(F.col("column_name") == c).select(
            F.col("value").alias("_v"), F.col("encoding").alias("_enc"))
        out = (out.join(enc, out[c].cast("string").eqNullSafe(enc["_v"]), "left")
               .drop(c, "_v").withColumnRenamed("_enc", c))
    return out
