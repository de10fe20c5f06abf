"""Give not-modified captures of a web archive the response they stand for.

A revisit record has headers but no body. It takes the body of the latest
earlier full response for the same canonical URL, provided that the validators
agree, and that response's headers updated by its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quay.operators.stats import null_safe_join
from quay.session import shared_root

#: Headers that describe the stored body or one connection; a not-modified answer does not change them.
FIXED_HEADERS = """connection content-encoding content-length content-range content-type keep-alive proxy-authenticate
proxy-authentication-info proxy-authorization proxy-connection te trailer transfer-encoding upgrade""".split()
TRACKING = "utm_[a-z]+|gclid|fbclid"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment, tracking parameters or last slash; parameters in order."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})=")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def header_list(head: Column) -> Column:
    """Names (in lower case) and values of a header block, without its status line."""
    lines = F.filter(F.split(F.coalesce(head, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("name"),
                                                    F.trim(F.regexp_replace(line, r"^[^:]+:", "")).alias("value")))


def header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), 0)["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, replaced by the fresh ones of the same name where those may change."""
    updates = F.filter(fresh, lambda h: ~h["name"].isin(FIXED_HEADERS))
    names = F.transform(updates, lambda h: h["name"])
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["name"])), updates)


def latest_earlier(events: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Append ``latest``: of the rows with the same key and a smaller ``at``, the greatest ``value`` that is not null.

    ``value`` must order by time. Rows are range-partitioned by key and time,
    so a key with a large share of them spreads over many tasks; what earlier
    partitions hold of a key is added from one row per partition and key.
    """
    shared_root(events.sparkSession)
    ranged = events.repartitionByRange(key, at).withColumn("_pid", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("_pid", key).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_pid", key).agg(F.max(value).alias("_last")).select("_pid", key, F.max("_last").over(before).alias("_carried"))
    local = ranged.withColumn("_local", F.max(value).over(here))
    return null_safe_join(local, carried, ["_pid", key]).withColumn("latest", F.coalesce("_local", "_carried")).drop("_pid", "_local", "_carried")


#: Status line of a response that holds the whole page.
FULL_RESPONSE = r"^HTTP/[0-9.]+ +200\b"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of a crawl with the response that it confirms.

    ``records``: ``record_id``, ``kind`` ("response" or "revisit"), ``url``,
    ``captured_at``, ``head`` (status line and headers as text), ``body``.
    Returns one row per revisit: ``record_id``, ``url``, ``captured_at``,
    ``response_id``, ``outcome``, ``headers`` and ``body``. The outcome is
    "merged"; "changed" if the entity tags, or else the modification dates, are
    both given and differ (the revisit then keeps its own headers and has no
    body); or "no earlier response", which null URLs and times always get.
    Records repeated under one id count once; other kinds are ignored, and so are
    responses with another status than 200, such as error pages and redirects.
    """
    is_full = (F.col("kind") != "response") | F.coalesce(F.col("head").rlike(FULL_RESPONSE), F.lit(False))
    records = records.select("record_id", "kind", "url", "captured_at", "head", "body").filter(F.col("record_id").isNotNull() & is_full)
    meta = records.select("record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
                          F.when(F.col("kind") == "revisit", header_list(F.col("head"))).alias("fresh")).filter("kind in ('response', 'revisit')").dropDuplicates(["record_id", "kind"])
    known = meta.filter("page is not null and at is not null")
    response = F.when(F.col("kind") == "response", F.struct("at", F.col("record_id").alias("id")))
    found = latest_earlier(known.withColumn("response", response), "page", "at", "response").filter("kind = 'revisit'")
    cols = ["record_id", "url", "captured_at", "fresh"]
    revisits = found.select(*cols, F.col("latest.id").alias("response_id")).unionByName(
        meta.filter("kind = 'revisit' and (page is null or at is null)").select(*cols, F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id")))

    responses = records.filter("kind = 'response'").dropDuplicates(["record_id"]).select(F.col("record_id").alias("response_id"), header_list(F.col("head")).alias("stored"), "body")
    # revisits without a response stay out of the join, where their nulls would meet in one task
    both = revisits.filter("response_id is not null").join(responses, "response_id").unionByName(
        revisits.filter("response_id is null"), allowMissingColumns=True)
    tags = [F.regexp_replace(header(F.col(c), "etag"), "^W/", "") for c in ("fresh", "stored")]
    dates = [header(F.col(c), "last-modified") for c in ("fresh", "stored")]
    changed = F.coalesce(tags[0] != tags[1], dates[0] != dates[1], F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "no earlier response").when(changed, "changed").otherwise("merged")
    merged = F.col("outcome") == "merged"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(merged, merged_headers(F.col("stored"), F.col("fresh"))).otherwise(F.col("fresh")).alias("headers"), F.when(merged, F.col("body")).alias("body"))
