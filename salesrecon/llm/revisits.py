"""Resolving not-modified revisits in web captures.

A crawler that asks for a page it has seen may get the answer "304 Not Modified". The capture
then holds headers but no page. Its page is that of the latest earlier full response to the same
address, if the validators (``ETag``, ``Last-Modified``) agree. The headers of the 304 answer
update the stored ones, except those that describe the body or the connection.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.llm.shared import staged

#: Headers of a 304 answer that don't replace stored ones (RFC 9110 and 9111): they describe the
#: stored body or a single connection.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range",
    "content-type", "etag", "keep-alive", "proxy-authenticate", "proxy-authentication-info",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
#: Query parameters that name a campaign, not a page.
CAMPAIGN = r"(?i)^(utm_[a-z]+|gclid|fbclid|ref)="


def canonical_url(url: Column) -> Column:
    """The address under which captures of a page meet.

    Drops the scheme, user, ``www.`` or ``m.``, default port, fragment, campaign parameters and
    closing slash; lower-cases the host; sorts the other parameters. Text that is no web address
    is only trimmed.
    """
    pattern = r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#:]+)(:\d+)?([^?#]*)(?:\?([^#]*))?(?:#.*)?$"
    part = lambda k: F.regexp_extract(F.trim(url), pattern, k)
    host = F.regexp_replace(F.lower(part(1)), r"^(www|m)\.", "")
    port = F.when(part(2).isin(":80", ":443"), "").otherwise(part(2))
    query = F.array_join(F.array_sort(F.filter(
        F.split(part(4), "&"), lambda p: (p != "") & ~F.regexp_like(p, F.lit(CAMPAIGN)))), "&")
    path = F.regexp_replace(part(3), "/+$", "")
    whole = F.concat(host, port, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(F.regexp_like(F.trim(url), F.lit(pattern)), whole).otherwise(F.trim(url))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-cased names; of names that differ only in case, the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    later = F.aggregate(named, F.array().cast("array<struct<key:string,value:string>>"), lambda kept, e: F.concat(
        F.filter(kept, lambda k: k["key"] != e["key"]), F.array(e)))
    return F.map_from_entries(later)


def resolve_revisits(captures: DataFrame, slice_seconds: int = 7 * 86400) -> DataFrame:
    """Find each not-modified capture's page.

    ``captures`` has ``capture_id``, ``url``, ``fetched_at`` (timestamp), ``status`` (200, 304,
    ...) and ``headers`` (map); other columns are ignored. Returns one row per capture of status
    304: ``capture_id, url_key, fetched_at, response_id, outcome, headers``. Outcomes:

    - ``resolved``: the latest earlier response of status 200; ``headers`` are the merged ones.
    - ``changed``: there is one, but a validator that both have differs, so the page captured
      then is not the one meant; ``response_id`` is NULL.
    - ``missing``: no earlier response, or the address or time is NULL.

    A strong and a weak ``ETag`` with the same text agree. If both sides have one, it decides
    alone; else ``Last-Modified`` does; without a common validator the response is taken.
    Of responses at the same time the largest ``capture_id`` is the latest, and a response at the
    time of the revisit counts as earlier. Repeated rows each get a result.

    An address's captures are searched in slices of time. What a slice needs from earlier ones is
    their last response alone, so an address with very many captures isn't one task's work.
    """
    rows = staged(captures.where(F.col("status").isin(200, 304)).select(
        "capture_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "status",
        _lower_names(F.col("headers")).alias("headers"),
        F.floor(F.unix_timestamp("fetched_at") / slice_seconds).alias("slice")), "captures")
    response = F.when(F.col("status") == 200, F.struct("fetched_at", "capture_id", "headers"))
    placed = rows.where(F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull())
    within = Window.partitionBy("url_key", "slice").orderBy("fetched_at", "status", "capture_id")
    found = placed.withColumn("own", F.last(response, ignorenulls=True).over(within)).where("status = 304")
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("url_key", "slice").agg(F.max_by(response, F.when(
        F.col("status") == 200, F.struct("fetched_at", "capture_id"))).alias("last")).select(
        "url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    lost = rows.where("status = 304").where(F.col("url_key").isNull() | F.col("fetched_at").isNull())
    joined = found.join(slices, ["url_key", "slice"]).withColumn("page", F.coalesce("own", "earlier"))
    joined = joined.unionByName(lost, allowMissingColumns=True)

    validator = lambda name: (F.col("headers")[name], F.col("page.headers")[name])
    tag, stored_tag = (F.regexp_replace(v, "^W/", "") for v in validator("etag"))
    date, stored_date = validator("last-modified")
    agrees = F.when(tag.isNotNull() & stored_tag.isNotNull(), tag == stored_tag).otherwise(
        F.coalesce(date == stored_date, F.lit(True)))
    outcome = F.when(F.col("page").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda k, _: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("page.headers", lambda k, _: ~F.map_contains_key(update, k)), update)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "capture_id", "url_key", "fetched_at",
        F.when(resolved, F.col("page.capture_id")).alias("response_id"), "outcome",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"))
