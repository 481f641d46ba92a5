from datetime import date
from types import SimpleNamespace

import pytest

from leadlens import cli, runtime
from leadlens.plans.behaviour import call_engagement
from leadlens.sources.workbooks import write_workbooks
from tests.support import create_df, collect_sorted_tuples


def test_cli_passes_options_to_job(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "call_engagement",
            "--data-dir",
            tiny_dir,
            "--as-of",
            "2025-05-31",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    expected_df = call_engagement(spark, tiny_dir, date(2025, 5, 31))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result")
    ) == collect_sorted_tuples(expected_df)


def test_ingests_workbooks_with_explicit_schema_and_surrogate_key(spark, tmp_path):
    schema = "main_domain string, site_name string"
    input_dir = write_workbooks(
        create_df(spark, schema, [("a.test", "A")] * 3),
        f"{tmp_path}/delivery",
        max_rows=2,
    )
    options = ["--schema", schema, "--table", "web_domains", "--new-id", "row_id"]
    cli.main(
        [
            "ingest_workbooks",
            "--input-dir",
            input_dir,
            "--output-dir",
            str(tmp_path),
            *options,
        ]
    )
    rows = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/web_domains.parquet"))
    assert len(set(rows)) == 3 and {row[1:] for row in rows} == {("a.test", "A")}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
