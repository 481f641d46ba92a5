"""Data skew tests: no shuffle may concentrate a hot user, a hot host or a group of duplicate rows in one task."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, to_date

from leadlens.operators import outreach, reports, sites, visits
from leadlens.operators.feature_table import user_feature_table
from leadlens.operators.snapshots import newest_snapshots
from leadlens.operators.taxonomy import Taxonomy
from leadlens.runtime import BROADCAST_LIMIT_SETTING
from tests.support import shuffle_sizes

AS_OF = date(2025, 6, 30)
TAXONOMY = Taxonomy(("1", "2"))
PARTITIONS = 32

OPERATORS = {
    "contact counts": lambda df: outreach.compute_counts_and_recency(df, AS_OF),
    "past contact counts": lambda df: outreach.compute_point_in_time_counts(
        df, [date(2025, 6, 20), AS_OF]
    ),
    "call totals": lambda df: outreach.compute_call_totals(df, AS_OF),
    "call tokens": lambda df: outreach.compute_call_tokens(df, AS_OF),
    "product sequences": lambda df: outreach.compute_item_sequences(df, AS_OF),
    "category shares": lambda df: visits.compute_category_shares(df, AS_OF),
    "host sequences": lambda df: visits.build_span_sequences(df, AS_OF),
    "host sets": lambda df: visits.collect_host_sets(df, AS_OF),
    "wide table": lambda df: user_feature_table(df, df, AS_OF),
    "new users": lambda df: reports.count_new_and_returning_users(
        df.withColumn("day", to_date("visited_at")), "uid", "day"
    ),
    "interests": lambda df: sites.build_interest_profiles(df, df, TAXONOMY, AS_OF),
    "site classes": lambda df: sites.with_category(
        df.select("row_id", "main_domain", "site_name"), df, TAXONOMY
    ),
    "current replies": lambda df: sites.current_replies(
        df.select("content", "result", "replied_at", "reply_id")
    ),
    "newest snapshots": newest_snapshots,
}


@pytest.fixture(scope="module")
def log(spark):
    """Build a skewed DataFrame with all log columns: a third is one user on one host, a third duplicates one row."""
    ids_df = spark.range(45_000, numPartitions=2).selectExpr(
        "if(id % 3 = 1, 1, id) AS id"
    )
    key = F.expr("if(id % 3 = 0, 'hot', hex(hash(id)))")
    timestamp = F.expr(
        "TIMESTAMP_NTZ '2025-06-30 12:00:00' - make_dt_interval(0, 0, 0, pmod(hash(id), 1500000))"
    )
    column_specs = [
        (
            col("id"),
            "event_id visit_id reply_id row_id duration interact say_count hangup",
        ),
        (
            key,
            "uid host main_domain product intent_label keypress rule_name semantic result",
        ),
        (timestamp, "event_at received_at visited_at replied_at snapshot_at"),
        (concat(key, lit("|ins")), "content"),
        (lit("ins"), "category site_name"),
        (lit("pick"), "event_type"),
        (lit("loan"), "product_line"),
    ]
    return ids_df.select(
        *(expr.alias(name) for expr, names in column_specs for name in names.split())
    ).checkpoint()


@pytest.fixture
def largest_share(setting):
    """Disable broadcasts and return a function giving the byte ratio of the largest partition to the largest shuffle."""
    setting("spark.sql.shuffle.partitions", str(PARTITIONS))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_LIMIT_SETTING, "-1")

    def measure_skew(df):
        sizes = shuffle_sizes(df)
        return max(map(max, sizes)) / max(map(sum, sizes))

    return measure_skew


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_keys_are_spread_across_partitions(log, largest_share, name):
    assert largest_share(OPERATORS[name](log)) < 3 / PARTITIONS


def test_naive_window_produces_skewed_partitions(log, largest_share):
    assert (
        largest_share(
            log.withColumn("rows", count("*").over(Window.partitionBy("uid")))
        )
        > 6 / PARTITIONS
    )


def test_backlog_partition_count_scales_with_visits(log, monkeypatch):
    monkeypatch.setattr(sites, "VISITS_PER_TASK", 1000)
    backlog_df = sites.find_unclassified_domains(log, log.filter("content = ''"), log)
    assert max(map(len, shuffle_sizes(backlog_df))) == 45
    assert backlog_df.filter("main_domain = 'hot'").first()[1:3] == (15_000, 1)
