import io
import math
import zipfile
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from leadlens.sources import storage, xlsx
from leadlens.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv, write_csv
from leadlens.sources.store import Store
from leadlens.sources.tables import (
    split_into_arrival_batches,
    from_records,
    overwrite_partitions,
    write_table,
)
from leadlens.sources.workbooks import read_workbooks, write_workbooks
from tests.awkward_tables import TEXTS
from tests.support import create_df, collect_sorted_tuples

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def inject_column_error(df, column):
    return df.withColumn(
        column,
        when(col(column).isNull(), col(column)).otherwise(raise_error("stopped")),
    )


def test_csv_round_trips_strings_numbers_and_timestamps(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (i, text, i / 7, timestamp)
        for i, text in enumerate([*TEXTS, "a\rb", '""', None])
    ]
    df = create_df(
        spark, "id bigint, text string, value double, at timestamp_ntz", rows
    )
    write_csv(df, str(tmp_path / "csv"))
    expected = [(i, text or None, *rest) for i, text, *rest in rows]
    assert (
        collect_sorted_tuples(read_csv(spark, str(tmp_path / "csv"), df.schema))
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_handles_missing_values_and_corrupt_records(spark, tmp_path, line_end):
    lines = ["name,value", "NaN,NaN", ",1.5", "x,oops", "y,1,extra", ""]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    schema = StructType.fromDDL("name string, value double")
    rows = read_csv(spark, str(tmp_path), schema, keep_unparsed=True).collect()
    assert [tuple(row) for row in rows[:2]] == [("NaN", None, None), (None, 1.5, None)]
    assert [row[CORRUPT_RECORD_COLUMN].strip() for row in rows[2:]] == lines[3:5]
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_csv_is_splittable_when_multi_line_is_disabled(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.csv").write_text(
        "id,text\n" + "".join(f'{i},"a, ""b"""\n' for i in range(500))
    )
    schema = StructType.fromDDL("id int, text string")
    multi_line_df, single_line_df = (
        read_csv(spark, str(tmp_path), schema, multi_line=enabled)
        for enabled in (True, False)
    )
    assert (
        collect_sorted_tuples(single_line_df)
        == collect_sorted_tuples(multi_line_df)
        == [(i, 'a, "b"') for i in range(500)]
    )
    assert (
        multi_line_df.rdd.getNumPartitions() == 1
        and single_line_df.rdd.getNumPartitions() > 5
    )


def test_read_workbooks_rejects_fraction_in_integer_column(spark, tmp_path):
    workbook_dir = write_workbooks(
        create_df(spark, "whole double, `it's` double", [(3.0, 1.7)]),
        str(tmp_path / "books"),
    )
    assert collect_sorted_tuples(
        read_workbooks(spark, workbook_dir, StructType.fromDDL("whole int"))
    ) == [(3,)]
    with pytest.raises(
        Exception, match=r"part-00000\.xlsx holds the fraction 1\.7 in column it's"
    ):
        read_workbooks(spark, workbook_dir, StructType.fromDDL("`it's` int")).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("p_date,814\n20250601,NaN\n20250602,7\n")
    counts_df = read_csv(spark, str(tmp_path), missing="NaN")
    assert counts_df.dtypes == [("p_date", "int"), ("814", "int")]
    assert collect_sorted_tuples(counts_df) == [(20250601, None), (20250602, 7)]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("old,new\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("new int, old int"),
            keep_unparsed=True,
        ).collect()


def test_csv_writes_vectors_and_arrays_as_json(spark, tmp_path):
    df = spark.createDataFrame(
        [(Vectors.sparse(9, [2], [0.5]), [1, 2])], ["vector", "ids"]
    )
    write_csv(df, str(tmp_path / "csv"))
    row = read_csv(
        spark, str(tmp_path / "csv"), StructType.fromDDL("vector string, ids string")
    ).first()
    assert '"indices":[2],"values":[0.5]' in row.vector and row.ids == "[1,2]"


@settings(deadline=None)
@given(st.lists(st.text() | st.text("_x01AF\x01\r<&"), min_size=1, max_size=30))
def test_workbook_round_trips_arbitrary_text(texts):
    workbook = xlsx.build_workbook(
        ["h"] * len(texts), [texts], [False] * len(texts), max_bytes=1 << 20
    )
    assert list(xlsx.iter_sheet_rows(workbook))[1] == dict(enumerate(texts))


def test_workbooks_round_trip_and_respect_the_row_limit(spark, tmp_path):
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 6)
    rows = [
        (2**60 + i, text, i * 1e-9, timestamp) for i, text in enumerate([*TEXTS, None])
    ]
    schema = "id bigint, text string, value double, at timestamp_ntz"
    df = create_df(spark, schema, [(0, None, math.nan, None), *rows]).coalesce(1)
    workbook_dir = write_workbooks(df, str(tmp_path / "export"), max_rows=10)
    files = sorted(Path(workbook_dir).glob("*.xlsx"))
    assert [len(list(xlsx.iter_sheet_rows(file.read_bytes()))) for file in files] == [
        11,
        11,
        len(rows) - 18,
    ]
    assert all(zipfile.ZipFile(file).testzip() is None for file in files)
    assert collect_sorted_tuples(read_workbooks(spark, workbook_dir, df.schema)) == [
        (0, None, None, None),
        *rows,
    ]


def test_repeated_or_failed_export_leaves_no_stale_workbooks(spark, tmp_path):
    export_dir = tmp_path / "export"
    write_workbooks(spark.range(40), str(export_dir), max_rows=2)
    workbook_dir = write_workbooks(spark.range(40).where("id < 0"), str(export_dir))
    assert len(list(export_dir.rglob("*.xlsx"))) == 1
    assert read_workbooks(spark, workbook_dir, spark.range(1).schema).count() == 0
    with pytest.raises(Exception, match="stopped"):
        write_workbooks(inject_column_error(spark.range(40), "id"), str(export_dir))
    assert not list(export_dir.rglob("*.xlsx"))


def test_dataframe_with_no_partitions_exports_header(spark, tmp_path):
    empty_df = create_df(spark, "name string", []).limit(0)
    assert (
        read_workbooks(
            spark, write_workbooks(empty_df, str(tmp_path / "export")), empty_df.schema
        ).count()
        == 0
    )


def test_reads_workbook_as_saved_by_spreadsheet_application(spark, tmp_path):
    rows_xml = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c t="str"><v>day</v></c></row>'
        '<row><c r="A2"><v>3.0</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" s="1"><v>45838</v></c></row>'
        '<row><c r="A3" t="e"><v>#N/A</v></c><c r="C3" t="str"><f>A1</f><v>007</v></c></row>'
        '<row><c r="A4" s="2"/></row>'
    )
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as package:
        package.writestr(
            "xl/workbook.xml",
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets><sheet r:id="b"/></sheets></workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="texts.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/data.xml"/></Relationships>',
        )
        package.writestr(
            "xl/texts.xml",
            f"<sst {SPREADSHEET_XMLNS}><si><t>n</t></si><si><t>name</t></si><si><r><t>保</t></r><r><t>险</t></r></si></sst>",
        )
        package.writestr(
            "xl/data.xml",
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        )
    (tmp_path / "a.xlsx").write_bytes(archive.getvalue())
    df = read_workbooks(
        spark, str(tmp_path), StructType.fromDDL("name string, n int, day date")
    )
    assert collect_sorted_tuples(df) == [
        ("007", None, None),
        ("保险", 3, date(2025, 6, 30)),
    ]
    with pytest.raises(PySparkException, match="lacks columns: uid"):
        read_workbooks(spark, str(tmp_path), StructType.fromDDL("uid string")).collect()


def test_from_records_converts_nan_to_null(spark):
    records = pd.DataFrame(
        {"name": ["a", math.nan], "value": [math.nan, 2], "code": [1, 2]}
    )
    assert collect_sorted_tuples(
        from_records(spark, records, "name string, value double, code string")
    ) == [
        (None, 2.0, "2"),
        ("a", None, "1"),
    ]
    with pytest.raises(ValueError, match="lack columns: other"):
        from_records(spark, records, "other int")


def test_partition_overwrite_and_full_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "split string, id int"
    write_table(create_df(spark, schema, [("train", 1), ("test", 2)]), path, ["split"])
    updated_df = overwrite_partitions(
        create_df(spark, schema, [("test", 3)]), path, "split", ["test"]
    )
    assert collect_sorted_tuples(updated_df) == [("test", 3), ("train", 1)]
    assert collect_sorted_tuples(spark.read.parquet(f"{path}/split=test")) == [(3,)]
    assert collect_sorted_tuples(
        overwrite_partitions(create_df(spark, schema, []), path, "split", ["test"])
    ) == [("train", 1)]
    assert collect_sorted_tuples(
        write_table(create_df(spark, schema, [("test", 4)]), path, ["split"])
    ) == [("test", 4)]


@pytest.mark.parametrize("write", [write_table, write_csv, write_workbooks])
def test_writers_do_not_overwrite_unrelated_directory(spark, tmp_path, write):
    unrelated_file = tmp_path / "folder" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="not written by an earlier run"):
        write(spark.range(3), str(unrelated_file.parent))
    assert unrelated_file.read_text() == "keep"


def test_latest_version_skips_uncommitted_version(spark, tmp_path):
    for version in range(1, 12):
        with suppress(InterruptedError), storage.new_version(
            spark, str(tmp_path)
        ) as version_dir:
            storage.write_json(spark, f"{version_dir}/number.json", version)
            if version == 11:
                raise InterruptedError
    assert (
        storage.read_json(
            spark, f"{storage.latest_version_path(spark, str(tmp_path))}/number.json"
        )
        == 10
    )


def test_arrival_batches_cover_all_rows(spark):
    ids = [(-(2**63),), (0,), (5,), (2**63 - 1,)]
    batches = list(
        split_into_arrival_batches(create_df(spark, "id bigint", ids), "id", 3)
    )
    assert (
        len(batches) == 3
        and [row for batch_df in batches for row in collect_sorted_tuples(batch_df)]
        == ids
    )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    storage.write_bytes_atomic(spark, path, b"first")
    with pytest.raises(FileExistsError):
        storage.write_bytes_atomic(spark, path, b"second")
    assert storage.read_bytes(spark, path) == b"first"


@pytest.fixture
def totals(spark, tmp_path):
    merge_rules = {"totals": lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))}
    return Store(spark, str(tmp_path), merge_rules, parts_per_merge=2)


def test_store_merges_compacts_and_skips_committed_batches(spark, totals):
    for batch_id in (0, 1, 1, 2, 0, 3):
        totals.upsert(
            {
                "totals": create_df(
                    spark, "key string, n bigint", [("a", 1), (f"k{batch_id}", 5)]
                )
            },
            batch_id,
        )
    assert collect_sorted_tuples(totals.read("totals")) == [
        ("a", 4),
        ("k0", 5),
        ("k1", 5),
        ("k2", 5),
        ("k3", 5),
    ]
    assert collect_sorted_tuples(
        totals.read("totals", create_df(spark, "key string", [("a",), ("a",), ("z",)]))
    ) == [("a", 4)]
    assert len({Path(file).parent for file in totals.read("totals").inputFiles()}) <= 2


def test_small_batches_do_not_rewrite_compacted_part(spark, totals):
    batch_df = create_df(spark, "key string, n bigint", [("a", 1)])
    files_per_commit = []
    for _ in range(7):
        totals.upsert({"totals": batch_df})
        files_per_commit.append(set(totals.read("totals").inputFiles()))
    assert files_per_commit[3] < files_per_commit[6] and collect_sorted_tuples(
        totals.read("totals")
    ) == [("a", 7)]


def test_failed_upsert_leaves_store_readable(spark, totals):
    batch_df = create_df(spark, "key string, n bigint", [("a", 1)]).repartition(1)
    with pytest.raises(FileNotFoundError):
        totals.read("totals")
    totals.upsert({"totals": batch_df}, 0)
    with pytest.raises(Exception, match="stopped"):
        totals.upsert({"totals": inject_column_error(batch_df, "n")}, 1)
    assert collect_sorted_tuples(totals.read("totals")) == [("a", 1)]
    totals.upsert({"totals": batch_df}, 1)
    assert collect_sorted_tuples(totals.read("totals")) == [("a", 2)]
