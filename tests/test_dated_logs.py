from datetime import date
from pathlib import Path

import pytest

from leadlens.operators import feature_table
from leadlens.plans import behaviour, behaviour_sql
from leadlens.runtime import cut_lineage
from leadlens.sources import schemas
from leadlens.sources.dated_logs import OUTREACH_ARRIVALS
from leadlens.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    create_df,
    physical_plan,
    read_records,
    count_scanned_rows,
    collect_sorted_tuples,
)
from tests.test_behaviour import AS_OF, make_event, make_visit


@pytest.fixture(scope="module")
def stored_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dated"))
    summary_df = behaviour.partition_logs_by_date(spark, awkward_dir, output_dir)
    assert_matches_sql(summary_df, behaviour_sql.LOG_DAYS, awkward_dir)
    return output_dir


@pytest.mark.parametrize(
    "job",
    [
        behaviour.build_user_feature_table,
        behaviour.host_sequences,
        behaviour.refresh_outreach_features,
    ],
    ids=lambda job: job.__name__,
)
def test_partitioned_and_unpartitioned_logs_produce_same_features(
    spark, awkward_dir, stored_dir, job
):
    assert collect_sorted_tuples(job(spark, stored_dir)) == collect_sorted_tuples(
        job(spark, awkward_dir)
    )


def test_time_window_prunes_date_partitions(spark, awkward_dir, stored_dir):
    visits = [
        row for row in read_records(awkward_dir, "host_visits") if row["visited_at"]
    ]
    recent_ids = {
        row["visit_id"]
        for row in visits
        if 0 <= (AS_OF - row["visited_at"].date()).days < 30
    }
    assert (
        count_scanned_rows(behaviour.host_category_shares(spark, stored_dir))
        == len(recent_ids)
        < len(visits) / 2
    )


def test_overlapping_batches_are_deduplicated_without_rewriting_partitions(
    spark, tmp_path
):
    def ingest_batch(*rows):
        batch_df = create_df(spark, schemas.HOST_VISITS, rows)
        return behaviour.store_log_delivery(
            spark, batch_df, "host_visits", str(tmp_path)
        )

    undated_visit = {"visit_id": 9}
    assert ingest_batch().count() == 0
    ingest_batch(make_visit(1, 5), make_visit(2, 0), make_visit(2, 0), undated_visit)
    files_before = set(Path(tmp_path).rglob("part-*"))
    stored_df = ingest_batch(make_visit(2, 0), make_visit(3, 0), undated_visit)
    assert collect_sorted_tuples(stored_df, "visit_id") == [(1,), (2,), (3,), (9,)]
    (new_file,) = files_before ^ set(Path(tmp_path).rglob("part-*"))
    assert new_file.parent.name == f"visited_on={AS_OF}"


def test_daily_refresh_skips_earlier_partitions(spark, tmp_path):
    initial_df = create_df(spark, schemas.OUTREACH_LOG, [make_event(1, 9, received=9)])
    late_df = create_df(spark, schemas.OUTREACH_LOG, [make_event(2, 40, received=0)])
    logs_dir = f"{tmp_path}/logs"
    features_dir = f"{tmp_path}/features"
    OUTREACH_ARRIVALS.take_in(initial_df.union(late_df), logs_dir)
    behaviour.refresh_outreach_features(
        spark, logs_dir, features_dir, through=date(2025, 6, 29), days=0
    )
    with pytest.raises(ValueError, match="catch up first"):
        behaviour.refresh_outreach_day(spark, late_df, features_dir, date(2025, 7, 1))
    arrivals_df = read_table(spark, logs_dir, OUTREACH_ARRIVALS.table)
    # Corrupt the earlier partition so that any attempt to read it fails.
    (earlier_file,) = Path(logs_dir).rglob("received_on=2025-06-21/part-*")
    earlier_file.write_bytes(b"unreadable")
    for _ in range(2):
        refreshed_df = behaviour.refresh_outreach_day(
            spark, arrivals_df, features_dir, AS_OF
        )
    assert collect_sorted_tuples(refreshed_df, "n_30", "n_60", "days_since") == [
        (1, 2, 9)
    ]


def test_feature_table_scans_each_log_at_most_twice(
    spark, tiny_dir, setting, monkeypatch
):
    plans = []

    def cut_lineage_spy(df):
        plans.append(physical_plan(df))
        return cut_lineage(df)

    setting("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(feature_table, "cut_lineage", cut_lineage_spy)
    table_names = ("outreach_log", "host_visits")
    features_df = feature_table.user_feature_table(
        *[read_table(spark, tiny_dir, name) for name in table_names], AS_OF
    )
    assert [
        "".join([*plans, physical_plan(features_df)]).count(f"{name}.parquet")
        for name in table_names
    ] == [2, 2]
