"""Chat transcripts as one string that reads back exactly.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed.  Each rendered turn is parsed again; if its text does not come back, its
control strings are escaped by a backslash after their first character.
Reading removes one such backslash, so any text survives.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of common chat models read as control tokens.
CONTROLS = (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ANY_CONTROL = "|".join(re.escape(c) for c in CONTROLS)
_PLAIN = rf"([<\[])(\\*)({_RESTS})"
_ESCAPED = rf"([<\[])\\(\\*)({_RESTS})"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Every control string, escaped or not, with one backslash more."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Every escaped control string with one backslash less."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn as it stands in the transcript; the role is URL-encoded."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(transcript: Column) -> Column:
    """The turns (role, text) of a transcript; text is null where a turn breaks the grammar."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(F.url_decode(role).alias("role"),
                        F.when(~body.rlike(_ANY_CONTROL), unescape(body)).alias("text"))
    return F.transform(F.array_remove(F.split(transcript, re.escape(START)), ""), turn)


def formatted(turns: DataFrame) -> DataFrame:
    """(conv_id, transcript, loss, identical) for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, ties by role and text; repeated rows are
    separate turns.  A null role or text is an empty one, and rows without
    conv_id form one conversation.  ``loss`` says for each turn whether a model
    is trained on its text.  ``identical`` confirms that the transcript reads
    back as the source.  Other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    back = F.get(parse(render(F.col("role"), F.col("text"))), F.lit(0))
    same = F.coalesce((back["text"] == F.col("text")) & (back["role"] == F.col("role")), F.lit(False))
    rows = rows.withColumn("shown", render(F.col("role"), F.when(same, F.col("text")).otherwise(escape(F.col("text")))))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "shown"))).alias("t"))
    joined = ordered.select("conv_id", "t", F.array_join("t.shown", "").alias("transcript"))
    source = F.transform("t", lambda t: F.struct(t["role"], t["text"]))
    return joined.select("conv_id", "transcript", F.transform("t.role", lambda r: r == TRAINED_ROLE).alias("loss"),
                         (parse(F.col("transcript")) == source).alias("identical"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns, and of the text under the loss mask, as read back from the transcripts."""
    read = formatted(turns).select("conv_id", "transcript", parse(F.col("transcript")).alias("turns"), "loss")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.filter("turns.text", lambda _, i: F.get("loss", i))
    texts = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.array_join(trained, "").alias("loss_text"),
                        F.length("transcript").cast("long").alias("formatted_chars"))
    return texts.select("conv_id", "n_turns", "turns_sha256", F.length("loss_text").cast("long").alias("loss_chars"),
                        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
