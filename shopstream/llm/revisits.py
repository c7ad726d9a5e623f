"""Resolution of not-modified revisits in a web archive.

A crawler that gets "not modified" stores no page, only headers.  Each such revisit
belongs to the latest earlier full response of the same canonical URL, provided that
their validators agree; the response's headers are then brought up to date with those
that a not-modified answer may change.

The search is an as-of join.  Captures of one URL are split by time span: within a
span a window finds the latest response, and one row for each span carries the latest
response of the spans before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.url_rules import address

SPAN_SECONDS = 3600

# Headers that a not-modified answer updates.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def lower_headers(headers: Column) -> Column:
    """Headers as entries by name, names in lower case; of repeated names the first counts, and null means none."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.array_sort(first), F.array().cast("array<struct<key: string, value: string>>"))


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers with the permitted ones of the revisit in place of its own, as a map."""
    fresh = F.filter(revisit, lambda e: e["key"].isin(UPDATED_HEADERS) & e["value"].isNotNull())
    names = F.transform(fresh, lambda e: e["key"])
    return F.map_from_entries(F.concat(F.filter(response, lambda e: ~F.array_contains(names, e["key"])), fresh))


def _agree(response: Column, revisit: Column) -> Column:
    """Whether validators agree: the entity tag, else the modification date, else the payload digest."""
    header = lambda capture, name: F.map_from_entries(capture["headers"])[name]
    tag = lambda capture: F.regexp_replace(header(capture, "etag"), "^W/", "")
    date = lambda capture: header(capture, "last-modified")
    return F.when(tag(revisit).isNotNull(), tag(revisit).eqNullSafe(tag(response))).when(
        date(revisit).isNotNull(), date(revisit).eqNullSafe(date(response))).otherwise(
        F.coalesce(revisit["digest"] == response["digest"], F.lit(False)))


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """(record_id, url, captured_at, outcome, response_id, headers) for every revisit in ``captures``.

    ``captures`` are (record_id, url, captured_at, status, headers, digest); status 304 is
    a revisit and 200 a full response, others are ignored.  ``outcome`` is ``resolved``,
    ``changed`` if the validators differ, or ``missing`` without an earlier response of the
    URL; only resolved revisits have merged headers.  Of responses at one time the highest
    record_id counts, and a response at the revisit's own time is not earlier.  Rows
    without a URL or time are missing.  Other columns are not read.
    """
    at = F.unix_micros("captured_at")
    record = F.struct(at.alias("at"), "record_id", lower_headers(F.col("headers")).alias("headers"), "digest")
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "url", "captured_at", address(F.col("url")).alias("address"), at.alias("at"),
        (F.col("status") == 200).alias("full"), record.alias("record"))
    rows = stored(rows.withColumn("span", F.floor(F.col("at") / (span_seconds * 1_000_000))), "captures")

    latest = (rows.where("full and address is not null and at is not null").groupBy("address", "span")
              .agg(F.max("record").alias("latest")))
    asked = rows.where("not full").select("address", "span").distinct()
    spans = asked.join(latest, ["address", "span"], "full")
    earlier = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(spans.select("address", "span", F.last("latest", ignorenulls=True).over(earlier).alias("carried")), "carried-responses")

    before = Window.partitionBy("address", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = F.max(F.when(F.col("full"), F.col("record"))).over(before)
    found = (rows.select("*", near.alias("near")).where("not full").join(carried, ["address", "span"], "left")
             .withColumn("response", F.coalesce("near", "carried")))
    response, revisit = F.col("response"), F.col("record")
    outcome = F.when(response.isNull(), "missing").when(_agree(response, revisit), "resolved").otherwise("changed")
    return found.select(revisit["record_id"].alias("record_id"), "url", "captured_at", outcome.alias("outcome"),
                        response["record_id"].alias("response_id"),
                        F.when(outcome == "resolved", merged_headers(response["headers"], revisit["headers"])).alias("headers"))
