from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat, floor, lit, log1p, when

from leadlens.columns import LOG_NUMERICS, LOG_SEQUENCES
from leadlens.operators import outreach, visits
from leadlens.operators.feature_table import user_feature_table
from leadlens.operators.snapshots import OutreachFeatureStore
from leadlens.plans import behaviour
from leadlens.sources import schemas
from leadlens.sources.store import Store
from tests.support import create_df, physical_plan, read_records, collect_sorted_tuples

AS_OF = date(2025, 6, 30)


def days_ago(days):
    return datetime(2025, 6, 30, 12) - timedelta(days=days)


def make_event(event_id, age_days, event_type="send", received=None, **overrides):
    timestamps = {
        "event_at": days_ago(age_days),
        "received_at": days_ago(age_days if received is None else received),
    }
    return {
        "event_id": event_id,
        "uid": "u",
        "event_type": event_type,
        "product_line": "loan",
        **timestamps,
        **overrides,
    }


def make_visit(visit_id, age_days, host="a.test", category="ins", uid="u"):
    return {
        "visit_id": visit_id,
        "uid": uid,
        "host": host,
        "category": category,
        "visited_at": days_ago(age_days),
    }


def test_counts_handle_window_boundaries_duplicates_and_future_events(spark):
    events = [
        make_event(event_id, age_days)
        for event_id, age_days in enumerate([-1, 0, 29, 30, 179, 180])
    ]
    edge_cases = [
        events[1],
        make_event(7, 0, "SEND"),
        make_event(8, 0, uid=None),
        make_event(9, 400, "call"),
    ]
    assert collect_sorted_tuples(
        outreach.compute_counts_and_recency(
            create_df(spark, schemas.OUTREACH_LOG, events + edge_cases), AS_OF
        )
    ) == [
        ("u", "call", "loan", 0, 0, 0, 0, 400),
        ("u", "send", "loan", 2, 3, 3, 4, 0),
    ]


def test_constant_shares_have_zero_standard_deviation(spark):
    visit_rows = [
        make_visit(span * 10 + n, span * 10, category="ins" if n == 0 else None)
        for span in range(3)
        for n in range(10)
    ]
    dispersion_df = visits.compute_activity_dispersion(
        create_df(spark, schemas.HOST_VISITS, visit_rows), AS_OF
    )
    assert collect_sorted_tuples(
        dispersion_df.where("category IN ('ins', 'car')"),
        "category",
        "fre_sd",
        "rate_sd",
        "rate_cv",
    ) == [
        ("car", 0.0, 0.0, None),
        ("ins", 0.0, 0.0, 0.0),
    ]


def test_feature_table_contains_numerics_and_aligned_sequences(spark):
    events = [
        make_event(
            1,
            2,
            "pick",
            product="p1",
            intent_label="A",
            keypress="1",
            duration=30,
            hangup=1,
        ),
        make_event(
            2, 2, "pick", product="p2", intent_label="B C", keypress="2", duration=-1
        ),
        make_event(3, 12, "send", product="p3"),
    ]
    visit_rows = [
        make_visit(1, 1, "B.test"),
        make_visit(2, 1, "b.test"),
        make_visit(3, 0, "c.test", "car"),
        make_visit(4, 200, uid="quiet"),
    ]
    features_df = user_feature_table(
        create_df(spark, schemas.OUTREACH_LOG, events),
        create_df(spark, schemas.HOST_VISITS, visit_rows),
        AS_OF,
    )
    assert features_df.columns == ["uid", *LOG_NUMERICS, *LOG_SEQUENCES]
    inactive_user, active_user = sorted(features_df.collect())
    assert {
        name: active_user[name]
        for name in LOG_SEQUENCES
        if active_user[name] and "keypress" not in name
    } == {
        "host_0009": "c.test b.test",
        "host_date_0009": "0 1",
        "host_fre_0009": "1 2",
        "label_0009": "A",
        "label_date_0009": "2",
        "sms_sent_products_1019": "p3",
        "sms_sent_products_date_1019": "12",
        "picked_products_0009": "p2 p1",
        "picked_products_date_0009": "2 2",
        "set_all_ins_host_180": "b.test",
        "set_all_ins_host_360": "b.test",
    }
    assert (
        active_user.keypress_120,
        active_user.duration_30,
        active_user.hangup_1_prob_60,
        active_user.pick_loan_30,
    ) == ("2 1", 30, 0.5, 2)
    assert (
        inactive_user.set_all_ins_host_360,
        inactive_user.fre_all_host_30,
        inactive_user.duration_30,
    ) == ("a.test", 0, 0)
    assert (
        inactive_user.ins_fre_rate_30
        is inactive_user.days_since_send_loan_date
        is inactive_user.fre_all_host_avg_30
        is None
    )


def test_point_in_time_counts_exclude_events_not_yet_received(spark):
    log_df = create_df(
        spark, schemas.OUTREACH_LOG, [make_event(1, 40), make_event(2, 35, received=5)]
    )
    assert collect_sorted_tuples(
        outreach.compute_point_in_time_counts(log_df, [date(2025, 5, 31), AS_OF]),
        "as_of",
        "n_60",
        "days_since",
    ) == [
        (date(2025, 5, 31), 1, 10),
        (AS_OF, 2, 35),
    ]


def test_backfill_overwrites_only_requested_dates(spark, tiny_dir, tmp_path):
    may, june = behaviour.MONTH_ENDS[-2:]
    initial_rows = collect_sorted_tuples(
        behaviour.backfill_outreach_features(
            spark, tiny_dir, str(tmp_path), [may, june]
        )
    )
    rerun_df = behaviour.backfill_outreach_features(
        spark, tiny_dir, str(tmp_path), [june]
    )
    assert collect_sorted_tuples(rerun_df) == [
        row for row in initial_rows if row[0] == june
    ]
    assert spark.read.parquet(str(tmp_path / "outreach_history")).count() == len(
        initial_rows
    )


def test_daily_refresh_reads_only_new_arrivals(spark, tmp_path):
    initial_events = [
        make_event(1, 181),
        make_event(2, 400),
        make_event(3, 0, "call", received=3),
        make_event(4, 300, "pick"),
    ]
    new_events = [
        make_event(5, 29, received=1),
        make_event(5, 29, received=1),
        make_event(6, -2, received=0),
        make_event(7, 250, "pick", 0),
    ]
    OutreachFeatureStore(spark, str(tmp_path)).catch_up(
        create_df(spark, schemas.OUTREACH_LOG, initial_events), date(2025, 6, 28)
    )
    restarted_store = OutreachFeatureStore(spark, str(tmp_path))
    for _ in range(2):
        restarted_store.catch_up(
            create_df(spark, schemas.OUTREACH_LOG, new_events), AS_OF
        )
    expected_df = outreach.compute_counts_and_recency(
        create_df(spark, schemas.OUTREACH_LOG, initial_events + new_events), AS_OF
    )
    assert restarted_store.as_of() == AS_OF and collect_sorted_tuples(
        restarted_store.read()
    ) == collect_sorted_tuples(expected_df)


def test_refresh_resumes_after_failure_at_month_boundary(spark, tmp_path, monkeypatch):
    events = [
        make_event(1, 179),
        make_event(2, 300),
        make_event(3, 178),
        make_event(4, -1, "call"),
        make_event(5, 400, "pick", received=-2),
    ]
    log_df = create_df(spark, schemas.OUTREACH_LOG, events)
    end_date = date(2025, 7, 2)
    store = OutreachFeatureStore(spark, str(tmp_path))
    store.catch_up(log_df, AS_OF)
    original_replace = Store.replace

    def fail_before_feature_write(target, contents, position):
        if "features" in contents and position > AS_OF.toordinal():
            raise InterruptedError
        original_replace(target, contents, position)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "replace", fail_before_feature_write)
        store.catch_up(log_df, end_date)
    restarted_store = OutreachFeatureStore(spark, str(tmp_path))
    assert restarted_store.as_of() == AS_OF
    restarted_store.catch_up(log_df, end_date)
    assert collect_sorted_tuples(restarted_store.read()) == collect_sorted_tuples(
        outreach.compute_counts_and_recency(log_df, end_date)
    )


def test_training_set_preserves_profiles_and_recomputes_behaviour_features(
    spark, tmp_path
):
    stale_features = {
        "send_loan_30": 9.0,
        "days_since_send_loan_date": 9.0,
        "host_0009": "stale",
        "new_age": 40.0,
        "paid": 1,
    }
    tables = {
        "user_features": create_df(
            spark,
            schemas.USER_FEATURES,
            [{"uid": uid, **stale_features} for uid in ("quiet", "u")],
        ),
        "outreach_log": create_df(
            spark,
            schemas.OUTREACH_LOG,
            [make_event(1, 3), make_event(1, 3), make_event(2, 0, uid="stranger")],
        ),
        "host_visits": create_df(
            spark,
            schemas.HOST_VISITS,
            [make_visit(1, 2), make_visit(2, -1, "later.test")],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    training_df = behaviour.assemble_training_set(spark, str(tmp_path))
    assert training_df.schema == schemas.USER_FEATURES
    assert collect_sorted_tuples(training_df, "uid", *stale_features) == [
        ("quiet", 0, None, None, 40, 1),
        ("u", 1, 3, "a.test", 40, 1),
    ]


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    exact_users = defaultdict(set)
    for row in read_records(data_dir, "host_visits"):
        if None not in (
            row["uid"],
            row["visited_at"],
            row["province_code"],
            row["category"],
        ):
            for days in (10, 20, 30):
                if 0 <= (AS_OF - row["visited_at"].date()).days < days:
                    exact_users[row["province_code"], row["category"], days].add(
                        row["uid"]
                    )
    estimates = {
        row[:3]: row.users
        for row in behaviour.approx_active_users(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {key: len(users) for key, users in exact_users.items()}, rel=0.03, abs=1
    )


def test_empty_uid_counts_as_active_user(spark):
    visits_df = create_df(
        spark,
        schemas.HOST_VISITS,
        [{**make_visit(1, 25, uid=""), "province_code": "1"}],
    )
    assert collect_sorted_tuples(visits.estimate_active_users(visits_df, AS_OF)) == [
        ("1", "ins", 30, 1)
    ]


def test_finds_frequent_hosts_in_long_tailed_data(spark):
    host = when(col("id") % 2 == 0, floor(log1p("id") * 9)).otherwise(-col("id"))
    visits_df = spark.range(200_000).select(concat(lit("H"), host).alias("host"))
    exact_counts = Counter(name.lower() for name in visits_df.toPandas().host)
    frequent_hosts = visits.estimate_frequent_hosts(visits_df).collect()
    assert {name for name, count in exact_counts.items() if count >= 400} <= {
        row.host for row in frequent_hosts
    }
    for row in frequent_hosts:
        assert (
            exact_counts[row.host] >= 200
            and abs(row.visits - exact_counts[row.host]) <= 200
            and row.total_visits == 200_000
        )


def test_frequent_hosts_ignore_null_and_empty_hosts(spark):
    assert (
        visits.estimate_frequent_hosts(
            create_df(spark, "host string", [("",), (None,)])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        behaviour.host_sequences,
        behaviour.call_token_sequences,
        behaviour.product_sequences,
    ],
)
def test_sequence_jobs_scan_once_and_limit_before_shuffle(
    spark, tiny_dir, setting, job
):
    setting("spark.sql.adaptive.enabled", "false")
    plan = physical_plan(job(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and ", Partial" in plan and "Python" not in plan


def test_dropping_entry_count_eliminates_join(spark):
    sequences_df = visits.build_span_sequences(
        create_df(spark, schemas.HOST_VISITS, [make_visit(1, 1)]), AS_OF
    )
    assert "Join" not in physical_plan(sequences_df.drop("entries"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    scan = physical_plan(behaviour.host_category_shares(spark, tiny_dir)).partition(
        "PushedFilters"
    )[2]
    assert (
        "GreaterThanOrEqual(visited_at,2025-06-01" in scan
        and "LessThan(visited_at,2025-07-01" in scan
    )
    assert "host:" not in scan and "p_date" not in scan
