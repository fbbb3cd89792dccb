"""Web captures that a server answered with "not modified", completed from earlier responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a "not modified" answer that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """The url with scheme and host in lower case, without fragment, default port or an empty path."""
    parts = [F.regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?", k) for k in range(1, 5)]
    host = F.regexp_replace(F.lower(parts[1]), r"(?<!:):(80|443)?$", "")
    path = F.when(parts[2] == "", "/").otherwise(parts[2])
    return F.when(parts[0] == "", F.trim(F.substring_index(url, "#", 1))).otherwise(
        F.concat(F.regexp_replace(F.lower(parts[0]), "^https$", "http"), F.lit("://"), host, path, parts[3]))


def resolve_revisits(captures: DataFrame, slot_seconds: int = 86_400) -> DataFrame:
    """Complete each revisit from the latest earlier full response of its url.

    ``captures`` has ``record_id, url, ts, kind`` ('response' or 'revisit'), ``etag, last_modified``,
    ``headers`` (array of name and value) and ``body``.  Returns one row per revisit: ``record_id, url, ts,
    refers_to, status, headers, body``.  The status is

    * ``resolved``: the entity tags agree (weak marks aside) or, where one is missing, the
      modification times do.  Body and headers are those of the response, except that the
      revisit's ``UPDATED_HEADERS`` replace its own;
    * ``changed``: validators differ or none can be compared;
    * ``missing``: there is no earlier response, or the revisit lacks a url or time.

    The last two keep the revisit's own headers and have no body.  Among responses of one moment
    the largest ``record_id`` counts as latest, and a revisit comes after responses of its moment.
    Record ids are unique; of repeated rows one is used.

    A url's captures are split into slots of ``slot_seconds``.  The last response of each slot is
    carried forward over slots, so no task holds all captures of a frequent url.  Bodies move
    only once, to the revisits that need them.
    """
    rows = captures.dropDuplicates(["record_id"])
    response = F.col("kind") == "response"
    light = (rows.where("kind in ('response', 'revisit')")
             .select("record_id", "ts", "kind", canonical_url(F.col("url")).alias("page"),
                     F.floor(F.unix_timestamp("ts") / slot_seconds).alias("slot"),
                     F.struct("ts", "record_id", "etag", "last_modified").alias("capture")))
    placed = light.where("page is not null and ts is not null")
    before = Window.partitionBy("page", "slot").orderBy("ts", "kind", "record_id")
    near = (placed.withColumn("near", F.last(F.when(response, F.col("capture")), ignorenulls=True).over(before))
            .where("kind = 'revisit'"))
    last = placed.where(response).groupBy("page", "slot").agg(F.max("capture").alias("last"))
    slots = last.join(near.select("page", "slot").distinct(), ["page", "slot"], "full_outer")
    carried = slots.select("page", "slot", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    found = (near.join(carried, ["page", "slot"], "left")
             .select("record_id", "capture", F.coalesce("near", "carried").alias("earlier")))

    tags = [F.regexp_replace(F.col(f"{c}.etag"), "^W/", "") for c in ("capture", "earlier")]
    same = F.coalesce(tags[0] == tags[1], F.col("capture.last_modified") == F.col("earlier.last_modified"), F.lit(False))
    found = found.select("record_id", F.col("earlier.record_id").alias("refers_to"),
                         F.when(F.col("earlier").isNull(), "missing").when(same, "resolved").otherwise("changed").alias("status"))
    full = rows.where(response).select(F.col("record_id").alias("_full"), F.col("headers").alias("_stored"), "body")
    needed = found.where("status = 'resolved'").select(F.col("record_id").alias("_revisit"), F.col("refers_to").alias("_full"))
    names = ", ".join(f"'{n}'" for n in UPDATED_HEADERS)
    merged = F.expr(f"""
        concat(filter(_stored, h -> not coalesce(array_contains(
                   transform(filter(headers, n -> lower(n.name) in ({names})), n -> lower(n.name)), lower(h.name)), false)),
               filter(coalesce(headers, array()), h -> lower(h.name) in ({names})))""")
    return (rows.where("kind = 'revisit'").select("record_id", "url", "ts", "headers")
            .join(found, "record_id", "left")
            .join(full.join(needed, "_full").drop("_full"), F.col("record_id") == F.col("_revisit"), "left")
            .select("record_id", "url", "ts", "refers_to", F.coalesce("status", F.lit("missing")).alias("status"),
                    F.when(F.col("_revisit").isNotNull(), F.coalesce(merged, "headers")).otherwise(F.col("headers")).alias("headers"),
                    "body"))
