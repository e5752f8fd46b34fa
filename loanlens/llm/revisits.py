"""Resolve "not modified" captures of a web archive.

A crawler that is told "304 Not Modified" stores a revisit record without a
body. To read the page as it was at that time, the record has to be joined with
the latest earlier full response of the same address, provided that the two
agree on the page's validators, and the response's headers brought up to date
with those that a 304 may carry.

Popular addresses are captured very often. Their captures are dealt by day:
one pass finds the latest response within the day, another the last one of the
days before, over a single row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response sends to update the stored ones (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that mark a visit and not a page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """An address without scheme, default port, fragment, tracking parameters and final slash."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    named = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(named) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(named), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that then repeat, the first counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The response behind every revisit record, with its headers brought up to date.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind``
    (response or revisit), ``status`` and ``headers`` (a map). ``outcome`` is
    ``resolved``; ``unchecked`` where the two share no kind of validator;
    ``changed`` where validators differ, so the stored body is not the page
    that the server meant; or ``orphan`` without an earlier full response, as
    for revisits without address or time. Of responses at the same time the
    greatest ``record_id`` counts, and repeated records count once.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"), "kind", "status", lower_names(F.col("headers")).alias("headers"))
    rows = rows.where(F.col("record_id").isNotNull()).dropDuplicates(["record_id"]).withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("at").isNotNull()
    seen = rows.where(full | (F.col("kind") == "revisit")).withColumn("full", F.when(full, F.struct("at", "record_id")))

    within = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = seen.groupBy("page", "day").agg(F.max("full").alias("full")).withColumn("before", F.max("full").over(earlier)).select("page", "day", "before")
    asked = seen.select("record_id", "page", "at", "day", "kind", F.max("full").over(within).alias("same_day")).where(F.col("kind") == "revisit")
    linked = asked.join(days, ["page", "day"], "left").select("record_id", "page", F.when(F.col("at").isNotNull(), F.coalesce("same_day.record_id", "before.record_id")).alias("response_id"))

    sent = rows.where(F.col("kind") == "revisit").select("record_id", F.col("headers").alias("sent"))
    kept = rows.where(full).select(F.col("record_id").alias("response_id"), F.col("headers").alias("kept"))
    both = linked.join(sent, "record_id").join(kept, "response_id", "left")

    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")

    def changed_at(headers: Column) -> Column:
        return F.try_element_at(headers, F.lit("last-modified"))

    same = F.coalesce(tag(F.col("sent")) == tag(F.col("kept")), changed_at(F.col("sent")) == changed_at(F.col("kept")))
    outcome = F.when(F.col("response_id").isNull(), "orphan").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    update = F.map_filter("sent", lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("kept", lambda name, _: ~F.map_contains_key(update, name)), update)
    return both.select("record_id", "page", "response_id", outcome.alias("outcome"), F.when(outcome.isin("resolved", "unchecked"), merged).alias("headers"))
