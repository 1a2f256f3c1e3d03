"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule evaluated once; the ledger keeps the
measurements and one bit per failed rule.  A policy is a named set of rules, so
a new version, or a count of what each rule removes, needs the bits alone and
no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits: what fails, given the measurements.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "exclamations": "3 * n_exclamations > n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length"),
    "v2": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations")


def bits(rules: tuple[str, ...]) -> int:
    """The bits of a set of rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements, failed) for every row of ``docs`` (doc_id, text).

    A null text is measured as an empty one.  Repeated rows stay repeated, other
    columns are left out.  Repeated words are those in three-word windows that
    occur at least twice in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = (docs.select("doc_id", text.alias("text"))
             .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        (F.length("text") - F.length(_without(F.col("text"), "!"))).cast("long").alias("n_exclamations"))
    failed = reduce(lambda a, b: a.bitwiseOR(b), (
        F.when(F.expr(rule), F.lit(1 << k)).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())))
    return measured.withColumn("failed", failed)


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three which occurs twice or more.

    Each window becomes its 64-bit hash and its position.  After sorting, equal
    windows are neighbours.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, i: _equal(x, F.get(ordered, i - 1)) | _equal(x, F.get(ordered, i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            found, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    counted = F.transform(F.array(F.sort_array(windows)), repeated)
    return F.when(F.size(words) >= 3, F.get(counted, F.lit(0))).otherwise(0).cast("long")


def _equal(window: Column, other: Column) -> Column:
    return F.coalesce(window["hash"] == other["hash"], F.lit(False))


def kept(failed: Column, policy: str) -> Column:
    """Whether a document passes every rule of a policy."""
    return failed.bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    patterns = (entries.groupBy(F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))).alias("failed"))
                .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    return (patterns.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.expr("if((failed & r.bit) <> 0, n, 0)")).alias("failed"),
                 F.sum(F.expr("if(failed = r.bit, n, 0)")).alias("removed_alone")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict for every document under the newest policy."""
    found = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~kept(F.col("failed"), "base")).alias("base_failed"),
                        kept(F.col("failed"), "v2").alias("kept"), "failed")
