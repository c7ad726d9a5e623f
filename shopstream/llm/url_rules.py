"""URL rules that follow redirects and canonical links.

A rule allows or blocks a host, its subdomains and the paths that start like its own;
the longest fitting rule decides.  Addresses that redirect to each other or name each
other as canonical are one page under several names.  They form classes, the
connected components of these links, and an address without a rule of its own takes
over the decision of its class: allow if any of its addresses is explicitly allowed,
else block if any is blocked, else allow.  The rules judge all addresses of a class, also
those that were never crawled, as blocked sites often are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.operators.components import connected_components

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
ADDRESS_PARTS = r"(?s)^([^/?]*)([^?]*)"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
CANONICAL_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
HOST_SHARES = 16  # tasks that may judge the addresses of one host


def url_part(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, part), F.lit(""))


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null or without ``://``."""
    return F.translate(url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for null or without ``://``."""
    return url_part(url, 2)


def address(url: Column) -> Column:
    """What tells pages apart: host, path and query, not scheme or fragment; null if there is no host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, url_path(url), url_part(url, 3)))


def resolved(link: Column, page: Column) -> Column:
    """``link``, as written in the markup of the page at the URL ``page``, as a full URL.

    ``&amp;`` is read as ``&``; links of other schemes, such as ``mailto:``, are null.
    """
    link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    path = url_path(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^.*/", 0))
    target = F.when(F.startswith(link, F.lit("/")), link).otherwise(F.concat(folder, link))
    # "." and ".." in the path name this folder and the one above
    steps = F.split(F.regexp_extract(target, r"(?s)^[^?#]*", 0), "/")
    above = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == "..", above(done))
                         .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    ends_in_folder = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    plain = F.concat(F.array_join(walked, "/"), ends_in_folder, F.regexp_extract(target, r"(?s)[?#].*$", 0))
    return (F.when(F.contains(link, F.lit("://")) & F.rlike(link, F.lit(SCHEME)), link)
            .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
            .when((link == "") | F.rlike(link, F.lit(SCHEME)) | (origin == ""), F.lit(None))
            .when(F.startswith(link, F.lit("?")), F.concat(origin, path, link))
            .when(F.startswith(link, F.lit("#")), F.concat(origin, path, url_part(page, 3), link))
            .otherwise(F.concat(origin, plain)))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules) with all rules that fit a host, whatever the path."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = rules.select(F.regexp_extract("rule", "^([^/]*)(.*)$", 1).alias("end"), F.struct(
        F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allows"), "rule",
        F.regexp_extract("rule", "^([^/]*)(.*)$", 2).alias("path")).alias("rule"))
    return (hosts.distinct().select("host", F.explode(ends).alias("end")).join(parts, "end")
            .groupBy("host").agg(F.collect_list("rule").alias("rules")))


def judge_addresses(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(address, rule, allows) of each address that a rule fits."""
    part = lambda k: F.regexp_extract("address", ADDRESS_PARTS, k)
    parted = addresses.select("address", part(1).alias("host"), part(2).alias("path"),
                              F.pmod(F.xxhash64("address"), F.lit(HOST_SHARES)).alias("share"))
    fitting = _host_rules(parted.select("host"), rules).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return (parted.join(fitting, ["host", "share"]).select("address", best.alias("best")).where("best is not null")
            .select("address", "best.rule", "best.allows"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame, id_column: str = "page_id",
               url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, class_id) for every row of ``pages``.

    ``rules`` are (rule, verdict), a rule written as host and path, like
    ``example.com/a/``; ``redirects`` are (from_url, to_url).  Canonical links and
    refresh redirects in the pages' markup count as well, also relative ones.  Of two
    rules of one length, one that allows comes first.  Null urls and such without ``://``
    have an empty host and path, no rule and no class, and are allowed.  Links that name
    no host are ignored.  Repeated rows get equal verdicts, an empty table gives an empty
    result, and other columns are not read.
    """
    url, html = F.col(url_column), F.coalesce(html_column, F.lit(""))
    link = lambda tag: address(resolved(F.regexp_extract(html, tag, 1), url))
    read = stored(pages.select(
        F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"),
        link(CANONICAL_TAG).alias("canonical"), link(REFRESH_TAG).alias("refresh")), "page-addresses")
    links = stored(redirects.select(address(F.col("from_url")).alias("a"), address(resolved(F.col("to_url"), F.col("from_url"))).alias("b"))
                   .unionByName(read.select(F.col("address").alias("a"), F.explode(F.array("canonical", "refresh")).alias("b")))
                   .where("a <> b").distinct(), "address-links")
    addresses = read.select("address").union(links.select("a")).union(links.select("b"))
    judged = stored(judge_addresses(addresses.where("address is not null").distinct(), rules), "judged-addresses")

    classes = stored(connected_components(links).withColumnRenamed("node", "address"), "address-classes")
    decided = classes.join(judged, "address").groupBy("component").agg(F.max("allows").alias("class_allows"))
    verdicts = judged.join(classes.join(decided, "component", "left"), "address", "full_outer")
    allows = F.coalesce("allows", "class_allows", F.lit(True))
    return read.join(verdicts, "address", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.when(allows, "allow").otherwise("block").alias("verdict"),
        F.col("component").alias("class_id"))
