"""Page captures that a server answered with "not modified", completed from earlier captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm.common import checkpointed

#: Query parameters that don't change a page.
TRACKING = "utm_[a-z]+|fbclid|gclid"
#: Headers of a "not modified" answer that don't replace those of the stored response: they
#: describe the connection or the stored body.
KEPT_FROM_RESPONSE = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def same_escapes(url: Column) -> Column:
    """The URL with one spelling of each percent-escape: plain where none is needed, else in capitals."""

    def one(part: Column) -> Column:
        char = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        code = F.when(char.rlike("^[A-Za-z0-9._~-]$"), char).otherwise(F.upper(F.substring(part, 1, 3)))
        return F.when(part.rlike("^%[0-9A-Fa-f]{2}"), F.concat(code, F.substring(part, 4, 1 << 30))).otherwise(part)

    parts = F.split(url, "(?=%[0-9A-Fa-f]{2})")
    return F.when(F.contains(url, F.lit("%")), F.array_join(F.transform(parts, one), "")).otherwise(url)


def canonical_url(url: Column) -> Column:
    """The form in which URLs of one page agree.

    Scheme and host are in lower case; "www.", default ports, fragments, tracking parameters and a
    last slash are gone; parameters are sorted; http and https count as one, and so do spellings of
    one percent-escape.
    """
    bare = same_escapes(F.regexp_replace(F.trim(url), "#.*$", ""))
    host = F.lower(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(f"^(?i)({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def lower_headers(headers: Column) -> Column:
    """A map of headers with names in lower case; of names that then agree, the last one stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    lower = F.transform(entries, lambda x: F.struct(F.lower(x["key"]).alias("key"), x["value"].alias("value")))
    names = F.array_distinct(F.transform(lower, lambda x: x["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(F.filter(lower, lambda x: x["key"] == name), -1)["value"]))


def resolved_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the latest full response of its page before it.

    ``captures`` has ``record_id``, ``record_type`` ("response" or "revisit"), ``url``, ``captured_at``,
    ``status``, ``headers`` (a map) and ``body``. Full responses are those with status 200. Returns a
    row for each revisit: ``record_id``, ``url``, ``captured_at``, ``response_id``, ``outcome``, and,
    where that is "resolved", ``headers`` and ``body``.

    The outcome is "no response" without an earlier one, and "changed" if the revisit's entity tag,
    or, where one side has none, its modification date differs from the response's. Otherwise the
    revisit's headers replace the response's, but for ``KEPT_FROM_RESPONSE``. Of responses at the same
    time the largest ``record_id`` counts; one at the time of the revisit is not earlier. Revisits
    with a null URL or time have no response. Every revisit gives one row, also where rows are repeated;
    of responses that share a ``record_id`` the latest is used.

    Pages can have very many captures. So they are searched by page and day, and a day's last response
    is carried to later days in a second step. Bodies are joined to the result only.
    """
    light = captures.select(
        "record_id",
        "url",
        "captured_at",
        canonical_url(F.col("url")).alias("page"),
        F.to_date("captured_at").alias("day"),
        F.expr("record_type <=> 'revisit'").alias("revisit"),
        F.expr("record_type <=> 'response' and status <=> 200").alias("full"),
        lower_headers(F.col("headers")).alias("headers"),
    )
    light = checkpointed(light.where("revisit or full"))
    response = F.when(F.col("full"), F.struct("captured_at", "record_id"))
    days = light.groupBy("page", "day").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    within = Window.partitionBy("page", "day").orderBy("captured_at", "full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = light.where("page is not null and day is not null").withColumn("same_day", F.last(response, ignorenulls=True).over(within)).where("revisit")
    placed = placed.join(days, ["page", "day"], "left").withColumn("response_id", F.coalesce("same_day.record_id", "before.record_id"))
    lost = light.where("revisit and (page is null or day is null)").withColumn("response_id", F.lit(None).cast(light.schema["record_id"].dataType))
    columns = ("record_id", "url", "captured_at", "headers", "response_id")
    revisits = placed.select(*columns).unionByName(lost.select(*columns))

    stored = light.where("full").groupBy(F.col("record_id").alias("response_id")).agg(F.max_by("headers", "captured_at").alias("stored"))
    matched = revisits.join(stored, "response_id", "left")
    tag = [F.regexp_replace(F.element_at(c, "etag"), "^W/", "") for c in ("headers", "stored")]
    date = [F.element_at(c, "last-modified") for c in ("headers", "stored")]
    same = F.coalesce(tag[0] == tag[1], date[0] == date[1], F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "no response").when(same, "resolved").otherwise("changed")
    new = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_FROM_RESPONSE))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(new), name)), new)
    matched = matched.withColumn("outcome", outcome).withColumn("headers", F.when(F.col("outcome") == "resolved", merged))
    full = captures.where("record_type = 'response' and status = 200")
    bodies = full.groupBy(F.col("record_id").alias("body_id")).agg(F.max_by("body", "captured_at").alias("body"))
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    return matched.join(bodies, wanted == F.col("body_id"), "left").select("record_id", "url", "captured_at", "response_id", "outcome", "headers", "body")
