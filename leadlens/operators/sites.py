"""LLM site classification: request and store replies, find unclassified domains and build interest profiles."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    max_by,
    when,
    zeroifnull,
)

from leadlens.functions.web import (
    canonical_tags,
    extract_site_domain,
    main_domain,
    build_site_key,
)
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.completions import REQUESTS_PER_TASK, ClientFactory, RequestLog
from leadlens.operators.lookups import LookupTable
from leadlens.operators.ranking import latest_per_key
from leadlens.operators.taxonomy import Taxonomy
from leadlens.operators.visits import RECENT_DAYS, filter_user_visits
from leadlens.runtime import cut_lineage, get_shuffle_partitions
from leadlens.sources.store import Store, keep_all

REPLY_ORDER = ("replied_at", "reply_id")
VISITS_PER_TASK = 500_000


def with_content_key(domains: DataFrame) -> DataFrame:
    """Add ``content``, the site key used in LLM requests. It is null if the domain or site name is missing."""
    return domains.withColumn(
        "content", build_site_key(col("main_domain"), col("site_name"))
    )


def current_replies(replies: DataFrame, key: str = "content") -> DataFrame:
    """Return the latest successful reply for each key."""
    return latest_per_key(drop_missing(replies, ["result"]), [key], REPLY_ORDER)


def to_reply_stats(replies: DataFrame) -> DataFrame:
    """Convert replies to input rows for :func:`merge_reply_tallies`. A failure never counts as the latest reply."""
    succeeded = col("result").isNotNull()
    return replies.select(
        "content",
        *(
            when(succeeded, col(name)).alias(name)
            for name in ("reply_id", "result", "replied_at")
        ),
        lit(1).cast("bigint").alias("attempts"),
        (~succeeded).cast("bigint").alias("failures"),
    )


def merge_reply_tallies(tallies: DataFrame) -> DataFrame:
    """Return the latest successful reply (null if none) and the attempt and failure counts per ``content``."""
    return latest_per_key(
        tallies,
        ["content"],
        REPLY_ORDER,
        attempts=F.sum("attempts"),
        failures=F.sum("failures"),
    )


class ReplyStore:
    """Stores the latest successful reply per site. Batches may arrive out of order, overlap or be replayed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(
            spark, folder, {"replies": merge_reply_tallies, "merged_ids": keep_all}
        )

    def merge(self, replies: DataFrame) -> None:
        """Upsert a batch of replies, skipping reply ids that were already merged."""
        if "merged_ids" in self._store:
            # Ids increase in arrival order, so a range filter lets the scan skip nearly all earlier batches.
            min_id, max_id = replies.agg(F.min("reply_id"), F.max("reply_id")).first()
            merged_ids = self._store.read("merged_ids").filter(
                col("reply_id").between(min_id, max_id)
            )
            replies = replies.join(merged_ids, "reply_id", "left_anti")
        self._store.upsert(
            {
                "replies": to_reply_stats(replies),
                "merged_ids": replies.select("reply_id"),
            }
        )

    def read(self) -> DataFrame:
        """Return one row per site, as described in :func:`merge_reply_tallies`."""
        return self._store.read("replies")


def request_missing_replies(
    domains: DataFrame,
    replies: DataFrame,
    taxonomy: Taxonomy,
    client_factory: ClientFactory,
    request_log: RequestLog,
    tasks: int | None = None,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Request a classification for each distinct site without a stored reply, using ``tasks`` concurrent tasks.

    Returns one row per site: ``stored`` is its existing reply, ``result`` or ``error`` is the outcome of the new
    request, and ``earlier_failures`` counts its failed requests in ``replies``.
    """
    sites = with_content_key(domains).select("content").dropna().distinct()
    history = merge_reply_tallies(to_reply_stats(replies))
    site_status = cut_lineage(
        sites.join(history, "content", "left").select(
            "content",
            col("result").alias("stored"),
            zeroifnull("failures").alias("earlier_failures"),
        )
    )
    requests = site_status.filter(col("stored").isNull()).withColumn(
        "prompt", taxonomy.prompt(col("content"))
    )
    return site_status.join(
        request_log.work_off(requests, client_factory, tasks, requests_per_task),
        "content",
        "left",
    )


def tag_sites(site_replies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each site's reply, ``origin`` and matched terms (``category``) from :func:`request_missing_replies`."""
    result = coalesce("stored", "result")
    origin = (
        when(isnotnull("stored"), "stored")
        .when(isnotnull("result"), "asked")
        .otherwise("failed")
    )
    category = canonical_tags(taxonomy.matches(result))
    return site_replies.select(
        "content",
        result.alias("result"),
        origin.alias("origin"),
        category.alias("category"),
    )


def with_category(
    domains: DataFrame, replies: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Add ``category``, the taxonomy terms in the site's current reply, or an empty string if it has no reply."""
    category = canonical_tags(taxonomy.matches(col("result")))
    category_lookup = LookupTable(
        current_replies(replies).select("content", category.alias("category")),
        ["content"],
    )
    return (
        category_lookup.attach(with_content_key(domains))
        .fillna("", "category")
        .drop("content")
    )


def build_interest_profiles(
    visits: DataFrame,
    replies: DataFrame,
    taxonomy: Taxonomy,
    as_of: date,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Aggregate recent visits by user and domain tag: visit count, distinct domains and share of the user's visits."""
    per_domain = current_replies(
        replies.withColumn("domain", extract_site_domain(col("content"))), "domain"
    )
    domain_tags = per_domain.select(
        "domain", taxonomy.tags(col("result")).alias("tags")
    )
    events = filter_user_visits(visits, as_of, days).select(
        "visit_id", "uid", main_domain(col("host")).alias("domain")
    )
    traffic = LookupTable(domain_tags, ["domain"]).attach(
        events.distinct().groupBy("uid", "domain").count()
    )

    # Also count every domain under a null tag to get the user's total without a second pass.
    tags_and_total = array_append(coalesce("tags", array()), lit(None).cast("string"))
    counts = (
        traffic.withColumn("tag", explode(tags_and_total))
        .groupBy("uid", "tag")
        .agg(F.sum("count").alias("visits"), count("*").alias("domains"))
    )
    share = col("visits") / F.max("visits").over(Window.partitionBy("uid"))
    return counts.withColumn("share", share).filter(col("tag").isNotNull())


def find_unclassified_domains(
    visits: DataFrame, replies: DataFrame, domains: DataFrame
) -> DataFrame:
    """Return visited main domains that have no successful reply, with their traffic and latest known site name.

    All three inputs are reduced to one row per domain before they are joined.
    """
    events = visits.filter(col("host") != "").withColumn(
        "main_domain", main_domain(col("host"))
    )
    # Nearly all visits are distinct, so deduplication buffers a task's whole input. Scale partitions with the log size.
    num_partitions = max(
        math.ceil(visits.count() / VISITS_PER_TASK),
        get_shuffle_partitions(visits.sparkSession),
    )
    repartitioned = events.select("visit_id", "uid", "main_domain").repartition(
        num_partitions, "visit_id", "uid", "main_domain"
    )
    per_user = repartitioned.distinct().groupBy("main_domain", "uid").count()
    traffic = per_user.groupBy("main_domain").agg(
        F.sum("count").alias("visits"), count("uid").alias("users")
    )
    classified = drop_missing(replies, ["result"]).select(
        extract_site_domain(col("content")).alias("main_domain")
    )
    site_names = (
        drop_missing(domains, ["site_name"])
        .groupBy(lower("main_domain").alias("main_domain"))
        .agg(max_by("site_name", "row_id").alias("site_name"))
    )
    return traffic.join(classified.distinct(), "main_domain", "left_anti").join(
        site_names, "main_domain", "left"
    )
