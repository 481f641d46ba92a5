import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from leadlens.columns import LABELS
from leadlens.operators.sampling import (
    seeded_hash,
    sample_rows,
    shuffle_split,
    stratified_folds,
    stratified_split,
)
from leadlens.plans.domains import sample_replies_for_review
from leadlens.plans.users import stratified_user_split
from tests.support import create_df, physical_plan, read_records, collect_sorted_tuples


def make_labelled_df(spark, label_counts):
    labels = [label for label, count in label_counts.items() for _ in range(count)]
    return create_df(spark, "id int, label int", list(enumerate(labels)))


def test_stratified_split_uses_largest_remainder_allocation(spark):
    split_df = stratified_split(
        make_labelled_df(spark, {None: 3, 0: 80, 1: 23, 2: 3, 3: 1, 4: 4}),
        "id",
        ["label"],
    )
    test_counts = Counter(
        row.label for row in split_df.where("split = 'test'").collect()
    )
    assert test_counts == {None: 1, 0: 16, 1: 5, 4: 1}
    assert split_df.count() == 114


def test_stratified_split_holds_out_lowest_hashes_per_stratum(spark):
    df = spark.range(60_000).withColumn("label", (col("id") % 3 == 0).cast("int"))
    split_df = stratified_split(df, "id", ["label"])
    split_pdf = split_df.withColumn("draw", seeded_hash("id")).toPandas()
    expected_test_mask = (
        split_pdf.groupby("label").draw.rank(method="first")
        <= split_pdf.stratum_rows // 5
    )
    assert ((split_pdf.split == "test") == expected_test_mask).all()
    assert "Exchange hashpartitioning" not in physical_plan(split_df)


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_df(spark, {0: 70, 1: 30})
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            stratified_split(input_df, "id", ["label"], seed=seed), "id", "split"
        )
        for input_df, seed in ((df, 42), (df.repartition(5), 42), (df, 7))
    )
    assert baseline == repartitioned != reseeded


def test_stratified_split_rejects_too_many_strata(spark):
    with pytest.raises(ValueError, match="strata"):
        stratified_split(
            spark.range(2000).withColumn("label", col("id")), "id", ["label"]
        )


@pytest.mark.parametrize(
    "rows, wanted", [(50, 20), (50, 50), (10, 20), (10, 0), (0, 5)]
)
def test_shuffle_split_has_exact_training_size(spark, rows, wanted):
    splits = [
        row.split for row in shuffle_split(spark.range(rows), "id", wanted).collect()
    ]
    assert (splits.count("train"), len(splits)) == (min(rows, wanted), rows)


def test_shuffle_split_avoids_join(spark):
    assert "Join" not in physical_plan(shuffle_split(spark.range(50), "id", 20))


def test_folds_are_balanced_overall_and_per_label(spark):
    folds_pdf = stratified_folds(
        make_labelled_df(spark, {0: 31, 1: 10, 2: 1, 3: 2}), "id", ["label"], 3
    ).toPandas()
    counts = folds_pdf.value_counts(["label", "fold"]).unstack(fill_value=0)
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()
    assert sorted(counts.sum()) == [14, 15, 15]


def test_sample_has_exact_size_and_is_deterministic(spark):
    sample = collect_sorted_tuples(sample_rows(spark.range(500), "id", 10))
    assert [rank for rank, _ in sample] == list(range(1, 11)) and len(
        {key for _, key in sample}
    ) == 10
    assert sample == collect_sorted_tuples(
        sample_rows(spark.range(500).repartition(3), "id", 10)
    )
    assert sample != collect_sorted_tuples(
        sample_rows(spark.range(500), "id", 10, seed=1)
    )
    assert sample_rows(spark.range(3), "id", 10).count() == 3


def test_user_split_preserves_label_combination_proportions(spark, data_dir):
    users = stratified_user_split(spark, data_dir).toPandas()
    assert len(users) == len(read_records(data_dir, "user_features"))
    assert (users.split == "test").sum() == math.ceil(len(users) / 5)
    for _, stratum in users.groupby(list(LABELS)):
        assert set(stratum.stratum_users) == {len(stratum)}
        assert set(stratum.stratum_test) == {(stratum.split == "test").sum()}
        assert abs(stratum.stratum_test.iloc[0] - len(stratum) / 5) < 1


def test_sampled_replies_are_unchanged(spark, data_dir):
    eligible_replies = {
        (row["reply_id"], row["content"], row["result"])
        for row in read_records(data_dir, "domain_replies")
        if row["result"] is not None
    }
    sample = sample_replies_for_review(spark, data_dir).collect()
    assert len(sample) == 10 and {row[1:4] for row in sample} <= eligible_replies
    assert {row.population for row in sample} == {len(eligible_replies)}
