"""Personal data in texts: patterns with fixed forms, and contexts learned from what these find."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed, table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starting only where a run of digits starts finds the same matches, without trying every digit of a long run.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Strings that could be personal data of a kind, if their context says so.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9.-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9.-])"),
    "phone": re.compile(r"(?<![0-9.+-])\(?[0-9]{2,4}\)?(?:[ -][0-9]{2,4}){1,4}(?![0-9.-])"),
}
#: What a text must hold for a loose pattern to be tried.
SIGNS = {"email": re.compile(r"[\[(](?:at|AT)[\])]"), "ip": re.compile(r":[0-9A-Fa-f]{1,4}:"), "card": DIGIT, "phone": DIGIT}
#: Words before a string that make up its context.
CONTEXT_WORDS = 2
#: Different known strings that a context must stand before, and the share of all that it stands before.
LEAST_KNOWN = 3
LEAST_CONFIDENCE = 0.8
ROUNDS = 3


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The matches of ``EMAIL``, found from the @ signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything that has the form of personal data."""
    found = [(0, *span) for span in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def loose_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Kind, start and end of strings outside the known spans that could be personal data."""
    starts, ends = sorted(x[1] for x in known), sorted(x[2] for x in known)
    found = []
    for kind, name in enumerate(KINDS):
        for m in LOOSE[name].finditer(text) if SIGNS[name].search(text) else ():
            # As many known spans start before its end as end before its start, so none overlaps it.
            if bisect_left(starts, m.end()) == bisect_right(ends, m.start()):
                found.append((kind, *m.span()))
    return found


def context(text: str, start: int) -> str | None:
    """The words before a place, in lower case, up to the start of the line; null if they have no letter."""
    before = text[max(0, start - 60) : start].rpartition("\n")[2].lower().split()[-CONTEXT_WORDS:]
    joined = " ".join(before)
    return joined if any(c.isalpha() for c in joined) else None


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: every string that is or could be personal data, with its context."""
    names = ("kind", "start", "end", "fixed", "string", "context")
    found_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_()), ("string", pa.string()), ("context", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in (x.as_py() or "" for x in batch.column("text")):
                known = fixed_spans(text)
                spans = [(*x, True) for x in known] + [(*x, False) for x in loose_spans(text, known)]
                found.append([dict(zip(names, (*x, re.sub(r"\W", "", text[x[1] : x[2]]).lower(), context(text, x[1])), strict=True)) for x in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, found_type)], ["doc_id", "found"])

    schema = "doc_id long, found array<struct<kind: int, start: int, end: int, fixed: boolean, string: string, context: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def trusted_strings(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Strings without a fixed form that their contexts show to be personal data: ``kind`` and ``string``.

    Contexts and strings are the two sides of a graph. Strings of a fixed form are certain at first.
    In each round a context is as good as the mean certainty of the different strings after it, if
    at least ``LEAST_KNOWN`` of these are known, and a string as certain as its contexts make it.
    """
    edges = checkpointed(found.where("context is not null").groupBy("kind", "context", "string").agg(F.max("fixed").alias("fixed")))
    scores = edges.groupBy("kind", "string").agg(F.max(F.col("fixed").cast("double")).alias("score"))
    for _ in range(rounds):
        scored = edges.join(scores, ["kind", "string"])
        contexts = scored.groupBy("kind", "context").agg(F.avg("score").alias("confidence"), F.sum("score").alias("known"))
        good = contexts.where((F.col("known") >= LEAST_KNOWN) & (F.col("confidence") >= 0.5))
        doubt = F.when(F.max("fixed"), 0.0).otherwise(F.product(1 - F.coalesce("confidence", F.lit(0.0))))
        scores = checkpointed(edges.join(good, ["kind", "context"], "left").groupBy("kind", "string").agg((1 - doubt).alias("score"), F.max("fixed").alias("fixed")))
    return scores.where((F.col("score") >= LEAST_CONFIDENCE) & ~F.col("fixed")).select("kind", "string")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each document.

    Returns ``doc_id``, the number of spans of a fixed form by kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (the digest of these spans) and ``spans``: these and the spans that
    learned contexts add. Spans are written as kind:start:end in code points, by kind and start. A
    null text counts as empty.
    """
    scanned = checkpointed(mentions(docs).withColumn("row", F.monotonically_increasing_id()))
    each = scanned.select("row", F.inline("found"))
    added = each.where("not fixed").join(trusted_strings(each), ["kind", "string"]).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    base = F.transform(F.filter("found", lambda x: x["fixed"]), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> F.Column:  # in a lambda, a second parameter would be the place in the array
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    every = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    joined = scanned.withColumn("base", base).join(added, "row", "left")
    return joined.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(every).alias("spans"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents of a data folder."""
    return personal_data(table(spark, data_dir, "documents"))
