"""Web-archive revisits resolved to the response they stand for.

A revisit record says that a page had not changed; its content is in an earlier
response. Each is matched with the latest earlier full response of the same
canonical URL. If the validators agree, the revisit gets that response's content
and headers, updated by those of its own that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Times are searched within spans of this many seconds; between spans only the
# last response is carried, so a URL captured very often fills many tasks.
SPAN_SECONDS = 6 * 3600
# Headers that describe the stored content and stay as they were.
CONTENT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Scheme and ``www.`` dropped, host in lower case, no default port, fragment or trailing slash, sorted query."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)),
                            r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The value of a header, whose names are in lower case, without a weak-validator mark."""
    return F.regexp_replace(F.element_at(headers, name), "^W/", "")


def latest_earlier(captures: DataFrame) -> DataFrame:
    """``record_id`` of each revisit and ``refers_to``, the latest response strictly before it, or null."""
    at = F.unix_micros("captured_at")
    found = F.when(F.col("record_type") == "response", F.struct(at.alias("at"), "record_id"))
    events = captures.select("record_id", "record_type", canonical_url(F.col("url")).alias("page"), at.alias("at"),
                             F.floor(at / (SPAN_SECONDS * 1_000_000)).alias("span"), found.alias("response"))
    within = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("page", "span").agg(F.max("response").alias("response"))
               .select("page", "span", F.max("response").over(before).alias("carried")))
    near = events.withColumn("near", F.max("response").over(within)).where("record_type = 'revisit'")
    return (near.join(carried, ["page", "span"], "left")
            .select("record_id", F.coalesce("near", "carried")["record_id"].alias("refers_to")))


def resolve(captures: DataFrame) -> DataFrame:
    """Every revisit of ``captures`` with the response it stands for.

    ``captures`` has ``record_id`` (unique), ``record_type`` (response or
    revisit), ``url``, ``captured_at``, ``headers`` (a map with lower-case names)
    and ``content``. Returns ``record_id``, ``refers_to``, ``outcome``, merged
    ``headers`` and ``content``. The outcome is ``resolved``; ``changed`` where
    entity tags, or else modification times, differ; ``unverified`` where no
    validator is on both; or ``missing`` without an earlier response. Only
    resolved revisits get content; the others keep their own headers. Of
    responses at one time the largest id counts. Records without a URL or time
    are missing; an empty table gives no rows.
    """
    known = captures.where("url IS NOT NULL AND captured_at IS NOT NULL")
    revisits = (captures.where("record_type = 'revisit'").select("record_id", F.col("headers").alias("own"))
                .join(latest_earlier(known), "record_id", "left"))
    responses = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), F.col("content").alias("stored_content"))
    same_tag = header(F.col("own"), "etag") == header(F.col("stored"), "etag")
    same_time = header(F.col("own"), "last-modified") == header(F.col("stored"), "last-modified")
    same = F.coalesce(same_tag, same_time)
    outcome = (F.when(F.col("refers_to").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    update = F.map_filter("own", lambda name, _: ~name.isin(*CONTENT_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.coalesce(F.map_contains_key(update, name), F.lit(False)))
    resolved = F.col("outcome") == "resolved"
    return (revisits.join(responses, "refers_to", "left").withColumn("outcome", outcome)
            .select("record_id", "refers_to", "outcome",
                    F.when(resolved, F.map_concat(kept, update)).otherwise(F.col("own")).alias("headers"),
                    F.when(resolved, F.col("stored_content")).alias("content")))
