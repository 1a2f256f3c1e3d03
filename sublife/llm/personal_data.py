"""Finding and masking personal data in texts.

Regular expressions propose spans, validators such as Luhn and mod 97 confirm
them, and words near a span raise or lower its score.  Four kinds are certain
once valid and are always reported; the others need enough score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import bounded_batches, texts


RESULT = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
          "spans array<struct<kind:string,start:int,end:int,score:double>>")
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40
REPORT_FROM = 0.6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ID_NUMBER = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_SECRET = re.compile(r"""\b(?:AKIA[0-9A-Z]{16}\b|(?:password|passwd|token|secret|api_key)[ ]?[=:][ ]?["']?[^\s"']{8,})""")

#: Words near a span that make a kind likelier, and words that speak against it.
CONTEXT = {
    "iban": ({"iban", "account", "bank", "konto", "cuenta", "compte"}, {"example", "invalid"}),
    "id_number": ({"ssn", "social", "security", "identity"}, {"order", "part", "serial", "invoice"}),
    "secret": ({"key", "login", "credentials", "access"}, {"example", "placeholder", "changeme"}),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN's check digits are right."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is the run of its characters before the @, found from the right.
        low = at
        while low > done and not _NOT_LOCAL.match(text, low - 1):
            low -= 1
        domain = _DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            yield low, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _found(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _found(_IP, _small_parts),
    "card": _found(_CARD, lambda s: 13 <= len(_digits(s)) <= 19 and luhn(_digits(s))),
    "phone": _found(_PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
    "iban": _found(_IBAN, mod97),
    "id_number": _found(_ID_NUMBER, lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00"),
    "secret": _found(_SECRET, lambda s: any(map(str.isdigit, s))),
}
PRIOR = {"email": 1.0, "ip": 1.0, "card": 1.0, "phone": 1.0, "iban": 0.8, "id_number": 0.5, "secret": 0.8}


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start; positions count code points, the end is exclusive."""
    found = []
    for kind, finder in FINDERS.items():
        for start, end in finder(text or ""):
            score = PRIOR[kind]
            if kind in CONTEXT:
                near = text[max(0, start - CONTEXT_CHARACTERS):start] + " " + text[end:end + CONTEXT_CHARACTERS]
                words = set(re.findall(r"[^\W\d_]+", near.lower()))
                score += 0.2 * bool(words & CONTEXT[kind][0]) - 0.3 * bool(words & CONTEXT[kind][1])
            if score >= REPORT_FROM:
                found.append((kind, start, end, min(1.0, score)))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts of the four certain kinds, and all spans.

    A null or empty text has no spans.  Spans of one kind never overlap; a
    match that fails its validator is dropped as a whole.
    """
    def search(batches):
        for batch in batches:
            spans = [find_spans(t) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in row) for row in spans], pa.int64()) for kind in BASE_KINDS]
            named = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in row] for row in spans]
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                        ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(named, kinds)],
                                             ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "spans"])
    docs = texts(docs)
    return docs.mapInArrow(search, RESULT)


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    if not text:
        return text
    out, done = [], 0
    for start, end, kind in sorted((s[1], -s[2], s[0]) for s in find_spans(text)):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join(out) + text[done:]


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in the column text masked; all columns and rows stay."""
    bounded_batches(docs.sparkSession)
    return docs.withColumn("text", F.udf(mask, "string", useArrow=True)("text"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``, with a digest of the certain kinds' positions."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(_written(certain), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
