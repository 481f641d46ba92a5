import random
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from leadlens.operators.lookups import CodeBook, CodeField, LookupTable, salted_join
from leadlens.operators.ranking import (
    latest_per_key,
    collect_top_n,
    add_row_number,
    add_running_total,
)
from leadlens.runtime import BROADCAST_LIMIT_SETTING, fits_broadcast
from tests.support import create_df, physical_plan, collect_sorted_tuples


def test_running_totals_span_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        ("hot" if i % 3 else f"key{i % 5}", i, rng.randint(-5, 9)) for i in range(900)
    ]
    df = create_df(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )
    expected = []
    for key in sorted({row[0] for row in rows}):
        group = [row for row in rows if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    totals_df = add_running_total(df, ["key"], ["place"], col("value"), "total")
    assert (
        collect_sorted_tuples(totals_df, "key", "place", "value", "total") == expected
    )


def test_row_numbering_distributes_large_group_across_tasks(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_number(
        spark.range(4000), [], [desc("id")], "place"
    ).withColumn("task", spark_partition_id())
    numbered_pdf = numbered_df.toPandas()
    assert (numbered_pdf.id + numbered_pdf.place == 4000).all()
    assert numbered_pdf.task.value_counts().max() < 2400


def test_row_numbers_are_contiguous_across_blocks_within_task(spark, setting):
    setting("spark.sql.shuffle.partitions", "2")
    numbered_df = add_row_number(
        spark.range(300_000).withColumn("key", col("id") % 3), ["key"], ["id"], "place"
    )
    assert numbered_df.where("place = id div 3 + 1").count() == 300_000


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).select((col("id") % 2).alias("key"), "id")
    top_n_df = collect_top_n(df, ["key"], [desc("id")], ["id"], 3)
    assert collect_sorted_tuples(top_n_df, "key", "items.id") == [
        (0, [98, 96, 94]),
        (1, [99, 97, 95]),
    ]
    assert "row_number(), 3, Partial" in physical_plan(top_n_df)


def test_latest_per_key_preserves_null_values(spark):
    rows = [
        ("a", 1, 9, "old", 1),
        ("a", 2, 1, "tie", 1),
        ("a", 2, 2, None, 1),
        ("a", None, None, "undated", 1),
    ]
    df = create_df(spark, "key string, time int, id int, value string, n int", rows)
    assert collect_sorted_tuples(
        latest_per_key(df, ["key"], ["time", "id"], n=F.sum("n"))
    ) == [("a", 2, 2, None, 4)]


def test_broadcast_check_counts_bytes(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "1000")
    assert fits_broadcast(create_df(spark, "text string", [("short",), (None,)]))
    assert not fits_broadcast(create_df(spark, "text string", [("long" * 300,)]))


def test_lookup_keeps_unmatched_rows(spark, lookup_path):
    df = create_df(
        spark, "id int, key string", [(1, "a"), (2, "a"), (3, "z"), (4, None)]
    )
    lookup_df = create_df(spark, "key string, value int", [("a", 7), ("b", 8)])
    joined_df = LookupTable(lookup_df, ["key"]).attach(df)
    assert collect_sorted_tuples(joined_df, "id", "value") == [
        (1, 7),
        (2, 7),
        (3, None),
        (4, None),
    ]
    assert ("_salt" in physical_plan(joined_df)) == (lookup_path == "shuffled")


def test_salted_join_distributes_hot_key_across_tasks(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(9000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_pdf = (
        salted_join(skewed_df, lookup_df, ["key"], "inner")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(joined_pdf.id) == list(range(9000))
        and (joined_pdf.value == joined_pdf.key + 1).all()
    )
    assert joined_pdf.task.value_counts().max() < 1200


def test_code_book_isolates_scopes(spark, lookup_path):
    code_book = CodeBook(
        create_df(
            spark,
            "scope string, value string, code int",
            [("x", "a", 5), ("y", "a", 6), ("y", "", 7)],
        )
    )
    rows = [(1, [["a"], ["a", "", "cut"], ["a"]]), (2, [[""], ["b"], []])]
    df = create_df(spark, "id int, texts array<array<string>>", rows * 2)
    fields = [
        CodeField("x", 1, 1, 0),
        CodeField("y", 2, 1, 0),
        CodeField("empty", 1, unknown=8, padding=9),
    ]
    encoded_df = code_book.encode(df, col("texts"), fields, "codes")
    assert (
        collect_sorted_tuples(encoded_df, "id", "codes")
        == [(1, [5, 6, 7, 8])] * 2 + [(2, [1, 1, 0, 9])] * 2
    )
