"""Resolve not-modified revisits of a web archive to the responses they stand for.

A crawler that asks again for a page it holds may get "304 Not Modified" and archive
a revisit record without a body. Its content is that of the latest earlier full
response of the same page, with the header fields that the 304 renewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Query parameters that name a visit, not a page.
VISIT_PARAMETERS = "utm_[a-z_]+|gclid|fbclid|msclkid|ref|sessionid|phpsessid"

# Header fields of a 304 that never replace those of the stored response: they
# describe the connection, or a body that the 304 doesn't have.
NOT_RENEWED = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops scheme, credentials, ``www.``, default port, fragment, visit parameters and
    closing slashes; lower-cases the host and sorts the remaining parameters.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    plain = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    address, query = F.split_part(plain, F.lit("?"), F.lit(1)), F.regexp_extract(plain, r"\?(.*)$", 1)
    host = F.lower(F.split_part(address, F.lit("/"), F.lit(1)))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@|:(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(address, "(/.*)$", 1), "/+$", "")
    kept = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(f"^({VISIT_PARAMETERS})(=|$)")
    )
    query = F.array_join(F.array_sort(kept), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def renewed_headers(stored_fields: Column, fresh_fields: Column) -> Column:
    """The stored response's header fields, updated with those that a 304 may renew."""
    fresh = F.map_filter(
        F.coalesce(fresh_fields, F.create_map().cast("map<string,string>")), lambda k, _: ~k.isin(NOT_RENEWED)
    )
    return F.map_concat(F.map_filter(stored_fields, lambda k, _: ~F.map_contains_key(fresh, k)), fresh)


def _opaque_tag(headers: Column) -> Column:
    """An entity tag without its weakness mark."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def latest_earlier(moments: DataFrame, value: str, period: str = "hour") -> DataFrame:
    """Add ``found``: per ``page``, the last non-null ``value`` strictly before ``date``.

    ``moments`` has one row per (page, date). Each period is searched by itself; what
    an earlier period ended with is carried over. A page with very many records is
    thus as many groups as it has periods, each bounded by the precision of ``date``.
    """
    moments = moments.withColumn("period", F.date_trunc(period, "date"))
    inside = Window.partitionBy("page", "period").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy("page", "period")
        .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("date"))).alias("last"))
        .withColumn("carried", F.last("last", ignorenulls=True).over(across))
        .select("page", "period", "carried")
    )
    return (
        moments.withColumn("near", F.last(value, ignorenulls=True).over(inside))
        .join(carried, ["page", "period"])
        .withColumn("found", F.coalesce("near", "carried"))
        .drop("near", "carried", "period")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified revisit, with the response that it stands for.

    ``captures`` holds ``record_id`` (long), ``url``, ``date`` (timestamp), ``type``
    (``response`` or ``revisit``), ``status`` (int) and ``headers`` (map of lower-case
    field names). Full responses have type ``response`` and status 200; revisits have
    type ``revisit`` and status 304.

    Returns ``record_id``, ``page`` (canonical URL), ``date``, ``response_id``,
    ``response_date``, ``outcome`` and ``headers`` (merged). Outcomes:

    * ``matched``: entity tag or, lacking one on either side, modification date agree.
    * ``unchecked``: the two records share no validator.
    * ``changed``: validators differ; the response isn't this revisit's content, so
      ``headers`` is null.
    * ``missing``: no full response came earlier, or URL or date is null.

    Of responses with equal page and date the largest ``record_id`` counts. Repeated
    revisits are resolved each. Other columns are ignored. No rows give no rows.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "date", "type", "status", "headers"
    )
    full = (F.col("type") == "response") & (F.col("status") == 200)
    revisit = (F.col("type") == "revisit") & (F.col("status") == 304)
    response = F.struct(
        "record_id", "date", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers")
    )
    moments = (
        rows.where((full | revisit) & F.col("page").isNotNull() & F.col("date").isNotNull())
        .groupBy("page", "date")
        .agg(F.max_by(F.when(full, response), F.when(full, F.col("record_id"))).alias("response"))
    )
    known = latest_earlier(moments, "response").select("page", "date", "found")
    tags = _opaque_tag(F.col("headers")), _opaque_tag(F.col("found.headers"))
    dates = F.col("headers")["last-modified"], F.col("found.headers")["last-modified"]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (
        F.when(F.col("found").isNull(), "missing")
        .when(agree.isNull(), "unchecked")
        .when(agree, "matched")
        .otherwise("changed")
    )
    return (
        rows.where(revisit)
        .join(known, ["page", "date"], "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "page",
            "date",
            F.col("found.record_id").alias("response_id"),
            F.col("found.date").alias("response_date"),
            "outcome",
            F.when(
                F.col("outcome").isin("matched", "unchecked"),
                renewed_headers(F.col("found.headers"), F.col("headers")),
            ).alias("headers"),
        )
    )
