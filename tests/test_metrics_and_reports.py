import math
from datetime import date

import pytest

from leadlens.operators import metrics
from leadlens.plans import reports
from tests.support import create_df, pairwise_auc, collect_sorted_tuples


def test_metrics_include_tasks_without_valid_rows(spark):
    df = create_df(spark, "y int, p double", [(1, math.nan), (0, 1.5), (1, None)])
    tasks = {"y": "p"}
    assert collect_sorted_tuples(metrics.compute_binary_metrics(df, tasks)) == [
        ("all", 0, None, None),
        ("y", 0, None, None),
    ]
    assert collect_sorted_tuples(metrics.compute_focal_losses(df, tasks)) == [
        ("all", 0, None),
        ("y", 0, None),
    ]
    assert collect_sorted_tuples(metrics.compute_binned_auc(df, tasks)) == [
        ("all", 0, 0, None),
        ("y", 0, 0, None),
    ]
    assert collect_sorted_tuples(
        metrics.compute_exact_auc(df.filter("y = 1"), ["p"], ["y"])
    ) == [("p", "y", 0, 0, None)]
    assert collect_sorted_tuples(
        metrics.compute_regression_metrics(df.filter("y = 1"), "y", {"p": 1})
    ) == [(0, None, None)]


def test_exact_auc_matches_pairwise_auc(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (int(i % 7 < 2), 0.5 if i % 3 == 0 else i * 37 % 101 - 50.0) for i in range(600)
    ]
    result = metrics.compute_exact_auc(
        create_df(spark, "y int, score double", rows), ["score"], ["y"]
    ).first()
    assert result.auc == pytest.approx(pairwise_auc(*zip(*rows)))


def test_class_metrics_break_ties_by_lowest_class(spark):
    df = create_df(
        spark,
        "y int, p array<double>",
        [(0, [0.5, 0.5]), (1, [0.5, 0.5]), (1, [1.0, 0.0])],
    )
    class_0, class_1, overall = collect_sorted_tuples(
        metrics.compute_class_metrics(df, "y", "p")
    )
    assert class_0 == ("0", 1, 1.0, pytest.approx(math.log(2)))
    assert class_1 == ("1", 2, 0.0, pytest.approx(math.log(2e7) / 2))
    assert overall[:3] == ("all", 3, pytest.approx(1 / 3))


def test_percentages_are_null_when_daily_total_is_zero(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("p_date,new,old\n20250101,1,3\n20250102,0,0\n")
    assert collect_sorted_tuples(
        reports.new_old_report_from_csv(spark, str(tmp_path))
    ) == [
        (date(2025, 1, 1), 1, 3, 4, 25.0, 75.0, "25.0%", "75.0%", 0.5, 2.5),
        (date(2025, 1, 2), 0, 0, 0, None, None, None, None, 0.0, 0.0),
    ]


def test_csv_report_rejects_invalid_date(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("p_date,new,old\n20250230,1,3\n")
    with pytest.raises(Exception, match="no yyyyMMdd date: 20250230"):
        reports.new_old_report_from_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "job, rerun, folder, header",
    [
        (
            reports.new_old_user_report,
            reports.new_old_report_from_csv,
            "new_old_counts",
            "p_date,new,old",
        ),
        (
            reports.province_stack_report,
            reports.province_report_from_csv,
            "province_counts",
            "p_date,814,835,851",
        ),
    ],
)
def test_reports_round_trip_through_csv(
    spark, awkward_dir, tmp_path, job, rerun, folder, header
):
    assert collect_sorted_tuples(
        job(spark, awkward_dir, str(tmp_path))
    ) == collect_sorted_tuples(rerun(spark, str(tmp_path / folder)))
    csv_text = "".join(file.read_text() for file in (tmp_path / folder).glob("*.csv"))
    assert csv_text.startswith(header + "\n") and (",NaN" in csv_text) == (
        folder == "province_counts"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "undated_visits"))
    assert {None, 0, 20250229} <= {row.p_date for row in quarantined_df.collect()}
