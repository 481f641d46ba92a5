"""Jobs that classify websites with an LLM and apply the resulting categories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, isnull, lit, nullif, when

from leadlens.functions.web import SEPARATOR, canonical_tags
from leadlens.operators import sites
from leadlens.operators.cleaning import drop_missing
from leadlens.operators.completions import REQUESTS_PER_TASK, ClientFactory, RequestLog
from leadlens.operators.profiling import profile_completeness
from leadlens.operators.sampling import SEED, sample_rows
from leadlens.operators.taxonomy import Taxonomy
from leadlens.plans.behaviour import LABEL_CUTOFF
from leadlens.runtime import cut_lineage, new_run_folder
from leadlens.sources.tables import split_into_arrival_batches, read_table, write_table
from leadlens.sources.text_files import read_term_list
from leadlens.sources.workbooks import read_workbooks, write_workbooks


def load_taxonomy(
    spark: SparkSession, data_dir: str, taxonomy_file: str | None = None
) -> Taxonomy:
    """Load the taxonomy from ``taxonomy_file`` (one term per line) if given, or from the ``taxonomy_terms`` table."""
    terms = (
        read_term_list(spark, taxonomy_file)
        if taxonomy_file
        else read_table(spark, data_dir, "taxonomy_terms")
    )
    return Taxonomy.from_table(terms)


def build_domain_prompts(
    spark: SparkSession, data_dir: str, taxonomy_file: str | None = None
) -> DataFrame:
    """Build a classification prompt for every site in ``web_domains``."""
    taxonomy = load_taxonomy(spark, data_dir, taxonomy_file)
    return sites.with_content_key(read_table(spark, data_dir, "web_domains")).select(
        "row_id",
        "content",
        lit(taxonomy.listing).alias("terms"),
        taxonomy.prompt(col("content")).alias("prompt"),
    )


def resume_domain_requests(
    spark: SparkSession,
    data_dir: str,
    make_client: ClientFactory,
    output_dir: str | None = None,
    taxonomy_file: str | None = None,
    tasks: int | None = None,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Query the LLM for sites with no reply. Reruns in the same directory reuse stored replies to avoid paying twice.

    Each of the ``tasks`` tasks (by default one per core) sends five concurrent requests. Replies are
    checkpointed after every ``requests_per_task`` requests per task.
    """
    output_dir = output_dir or new_run_folder(spark)
    taxonomy = load_taxonomy(spark, data_dir, taxonomy_file)
    replies = _request_missing_replies(
        spark, data_dir, taxonomy, make_client, output_dir, tasks, requests_per_task
    )
    status = when(isnull("result"), "failed").otherwise("ok").alias("status")
    return replies.filter(isnull("stored")).select(
        "content", status, "result", "error", "earlier_failures"
    )


def classify_domains(
    spark: SparkSession,
    data_dir: str,
    make_client: ClientFactory,
    output_dir: str | None = None,
    taxonomy_file: str | None = None,
    tasks: int | None = None,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Classify each distinct site, calling the LLM only if no reply is stored, and export the results as workbooks.

    Requests are sent as in :func:`resume_domain_requests`. Rows missing a domain or name are written to ``quarantine``.
    """
    output_dir = output_dir or new_run_folder(spark)
    taxonomy = load_taxonomy(spark, data_dir, taxonomy_file)
    incomplete_df = sites.with_content_key(
        read_table(spark, data_dir, "web_domains")
    ).filter(isnull("content"))
    write_table(
        incomplete_df.drop("content"), f"{output_dir}/quarantine/incomplete_sites"
    )
    replies = _request_missing_replies(
        spark, data_dir, taxonomy, make_client, output_dir, tasks, requests_per_task
    )
    tagged_df = write_table(
        sites.tag_sites(replies, taxonomy), f"{output_dir}/site_classes"
    )
    write_workbooks(tagged_df, f"{output_dir}/site_class_workbooks")
    return tagged_df


def tag_stored_replies(
    spark: SparkSession, data_dir: str, taxonomy_file: str | None = None
) -> DataFrame:
    """Match taxonomy terms in every stored reply without calling the LLM again, e.g. after a taxonomy change."""
    matched_terms = load_taxonomy(spark, data_dir, taxonomy_file).matches(col("result"))
    replies = _read_replies(spark, data_dir).withColumn("found", matched_terms)
    return replies.select(
        "reply_id",
        array_join("found", SEPARATOR).alias("matches"),
        array_size("found").alias("match_count"),
        canonical_tags(col("found")).alias("category"),
    )


def attach_site_classes(
    spark: SparkSession, data_dir: str, taxonomy_file: str | None = None
) -> DataFrame:
    """Left-join the categories from the stored replies onto ``web_domains``, keeping all of its rows."""
    taxonomy = load_taxonomy(spark, data_dir, taxonomy_file)
    return sites.with_category(
        read_table(spark, data_dir, "web_domains"),
        _read_replies(spark, data_dir),
        taxonomy,
    )


def upsert_reply_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the replies in batches into a store that keeps the latest successful reply per site."""
    store = sites.ReplyStore(
        spark, f"{output_dir or new_run_folder(spark)}/reply_store"
    )
    for batch in split_into_arrival_batches(
        _read_replies(spark, data_dir), "reply_id", batches
    ):
        store.merge(batch)
    return store.read()


def export_reply_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each site's current reply to workbooks, verify value counts per column, and return the reloaded rows."""
    current_replies = sites.current_replies(_read_replies(spark, data_dir))
    export_df = cut_lineage(
        current_replies.select("content", nullif("result", lit("")).alias("result"))
    )
    folder = write_workbooks(
        export_df, f"{output_dir or new_run_folder(spark)}/reply_workbooks"
    )
    reloaded_df = cut_lineage(read_workbooks(spark, folder, export_df.schema))
    expected, actual = (
        dict(profile_completeness(df).drop("missing").collect())
        for df in (export_df, reloaded_df)
    )
    if expected != actual:
        raise RuntimeError(
            f"{folder} holds {actual} values per column instead of {expected}"
        )
    return reloaded_df


def sample_replies_for_review(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = SEED
) -> DataFrame:
    """Randomly sample successful replies for manual review."""
    replies = drop_missing(_read_replies(spark, data_dir), ["result"]).select(
        "reply_id", "content", "result"
    )
    population_size = replies.agg(F.count("*")).scalar()
    return sample_rows(replies, "reply_id", count, seed).withColumn(
        "population", population_size
    )


def user_interest_tags(
    spark: SparkSession, data_dir: str, as_of: date = LABEL_CUTOFF
) -> DataFrame:
    """Build each user's interest profile from the categories of the sites visited in the last 30 days."""
    visits = read_table(spark, data_dir, "host_visits")
    return sites.build_interest_profiles(
        visits, _read_replies(spark, data_dir), load_taxonomy(spark, data_dir), as_of
    )


def unclassified_domain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the visited domains that have no reply yet, with their traffic, to choose what to classify next."""
    visits = read_table(spark, data_dir, "host_visits")
    domains = read_table(spark, data_dir, "web_domains")
    return sites.find_unclassified_domains(
        visits, _read_replies(spark, data_dir), domains
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "domain_replies")


def _request_missing_replies(
    spark: SparkSession,
    data_dir: str,
    taxonomy: Taxonomy,
    make_client: ClientFactory,
    folder: str,
    tasks: int | None,
    requests_per_task: int,
) -> DataFrame:
    request_log = RequestLog(spark, f"{folder}/request_log")
    domains = read_table(spark, data_dir, "web_domains")
    replies = _read_replies(spark, data_dir)
    return sites.request_missing_replies(
        domains, replies, taxonomy, make_client, request_log, tasks, requests_per_task
    )
