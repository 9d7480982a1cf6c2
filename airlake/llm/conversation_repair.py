"""Repair of chat conversations: faulty turns go, and roles alternate again, at the least cost."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.common import SPACES, checkpointed, joined
from airlake.llm.edit_search import run_table, whole_repair

#: Successive turn numbers that are searched in one task.
SPAN = 64

_TABLE = "array<struct<before: int, after: int, cost: long, edits: string>>"


def checked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, its ``fault`` and the ``code`` for the search.

    Turns are in the order of ``turn`` (nulls first), role and text. ``fault`` is ``blank`` without
    visible text, else ``duplicate`` after an equal role and text, else ``truncated`` if the text
    doesn't end in a full stop, question or exclamation mark, else null. A null role or text counts
    as one space. Turns are numbered within spans of ``SPAN`` turn numbers, so that a very long
    conversation is spread over tasks.
    """
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    ).withColumns({"span": F.floor(F.col("turn") / SPAN), "digest": F.sha2("text", 256)})
    when = F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy("conv_id", "role", "digest").agg(F.min(when)["turn"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = joined(rows, again, ["conv_id", "role", "digest"], "left")

    order = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = {c: F.lag(c).over(order) for c in ("turn", "role", "digest")}
    seen = F.col("n").isNotNull() & (
        ~F.col("turn").eqNullSafe(F.col("first")) | (before["turn"].eqNullSafe(F.col("turn")) & (before["role"] == F.col("role")) & (before["digest"] == F.col("digest")))
    )
    visible = F.rtrim("text", F.lit(SPACES))
    fault = F.when(visible == "", "blank").when(seen, "duplicate").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    rows = rows.select(
        "conv_id", "span", "turn", "role", "text",
        (F.row_number().over(order) - 1).cast("long").alias("at"),
        (F.col("turn").isNotNull() & ~before["turn"].eqNullSafe(F.col("turn"))).alias("new_turn"),
        fault.alias("fault"),
        initial.alias("initial"),
    )
    code = F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.col("fault").isNotNull(), "x").otherwise(F.col("initial"))
    return rows.withColumn("code", code)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = [[(a, b, *found) for (a, b), found in run_table(codes).items()] for codes in batch.column("codes").to_pylist()]
        kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        names = ("before", "after", "cost", "edits")
        found = pa.array([[dict(zip(names, x, strict=True)) for x in table] for table in tables], kind)
        kept = batch.drop_columns(["codes"])
        yield pa.RecordBatch.from_arrays([*kept.columns, found], [*kept.schema.names, "found"])


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each span once all spans of a conversation are known, and illegal turns between spans."""
    for batch in batches:
        costs, edits, between = [], [], []
        for spans in batch.column("spans").to_pylist():
            cost, chosen = whole_repair([{(x["before"], x["after"]): (x["cost"], x["edits"]) for x in span["found"]} for span in spans])
            costs.append(cost)
            edits.append([{"span": span["span"], "edits": part} for span, part in zip([*spans, spans[-1]], chosen, strict=True)])
            between.append(sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(spans, spans[1:])))
        kind = pa.list_(pa.struct([("span", pa.int64()), ("edits", pa.string())]))
        kept = batch.drop_columns(["spans"])
        arrays = [*kept.columns, pa.array(costs, pa.int64()), pa.array(edits, kind), pa.array(between, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, [*kept.schema.names, "cost", "edits", "between"])


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair each conversation at the least cost, and a summary of its faults.

    A valid conversation has user and assistant turns by turns, ends with an assistant turn, and may
    begin with a system turn; an empty one is valid. Keeping a turn costs nothing, changing its role
    to user or assistant 3, deleting it 4, and adding an empty turn 3. Blank and duplicate turns must
    be deleted; a truncated turn that stays costs 3. Among the cheapest repairs, the first one counts
    in the order delete (D), insert (I), keep (K), change the role (R).

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Roles
    count by their first letter; an empty role is none of the valid ones. See ``checked_turns`` for
    nulls, ties and repeated rows. The first result has one row per edit: ``conv_id``, its place
    (``span``, ``at``, ``step``; nulls first), ``edit``, ``role`` and ``text``. The second has one row per
    conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles don't follow each other) and ``cost``.
    """
    checked = checkpointed(checked_turns(turns))
    order = Window.partitionBy("conv_id", "span").orderBy("at")
    pair = F.concat(F.lag("initial").over(order), "initial")
    coded = F.sort_array(F.collect_list(F.struct("at", "code")))
    ends = F.struct("at", "initial")
    spans = checked.withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).groupBy("conv_id", "span").agg(
        F.array_join(F.transform(coded, lambda x: x["code"]), "").alias("codes"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.count_if("new_turn").alias("n_turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.min(ends)["initial"].alias("first"), F.max(ends)["initial"].alias("last"),
    )
    searched = spans.mapInArrow(_search, ", ".join(f"{n} {t}" for n, t in spans.drop("codes").dtypes) + f", found {_TABLE}")
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_turns"), F.lit(0)).alias("gaps")
    whole = searched.groupBy("conv_id").agg(gaps, *counts, F.sort_array(F.collect_list(F.struct("span", "first", "last", "found"))).alias("spans"))
    schema = ", ".join(f"{n} {t}" for n, t in whole.drop("spans").dtypes) + ", cost long, edits array<struct<span: long, edits: string>>, between long"
    chosen = checkpointed(whole.mapInArrow(_choose, schema))

    parts = chosen.select("conv_id", F.posexplode("edits").alias("part", "x"), F.size("edits").alias("n")).select("conv_id", "x.span", "x.edits", (F.col("part") == F.col("n") - 1).alias("ending"))
    steps = parts.where("not ending").select("conv_id", "span", F.posexplode(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS]"), F.lit(0))).alias("at", "letters")).withColumn("at", F.col("at").cast("long"))
    used = joined(checked, steps, ["conv_id", "span", "at"]).select("conv_id", "span", "at", "role", "text", "letters")
    null = F.lit(None).cast("string")
    added = parts.where("ending and edits != ''").select("conv_id", "span", F.lit((1 << 63) - 1).alias("at"), null.alias("role"), null.alias("text"), F.col("edits").alias("letters"))
    letters = F.posexplode(F.regexp_extract_all("letters", F.lit("."), F.lit(0))).alias("step", "letter")
    edits = used.unionByName(added).select("*", letters).select(
        "conv_id", "span", "at", "step",
        F.translate("letter", "JS", "IR").alias("edit"),
        F.when(F.col("letter").isin("I", "R"), "user").when(F.col("letter").isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("letter").isin("I", "J"), "").otherwise(F.col("text")).alias("text"),
    )
    summary = chosen.select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("between")).alias("illegal"), "cost")
    return edits, summary


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order; texts pass by and are not held."""

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

    conv, audit, digest, any_text = None, [], sha256(), False
    for batch in batches:
        for key, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text")), strict=True):
            if audit and key != conv:
                yield row()
                audit, digest, any_text = [], sha256(), False
            conv = key
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) * any_text}{role}:{text}".encode())
                any_text = True
    if audit:
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """The summary of each conversation with ``audit``, its edits' letters, and a digest of the result.

    ``repaired_sha256`` is taken of ``role:text`` of all turns that are left, joined by line feeds. This
    has to read a conversation in order, in one task; the task holds no texts but the one it reads.
    """
    edits, summary = repaired_conversations(turns)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("span"), "at", "step")
    digests = ordered.select("conv_id", "edit", "role", "text").mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string")
    return joined(summary, digests, ["conv_id"])
