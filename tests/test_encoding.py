import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from leadlens.columns import NUMERICS, TREE_SEQUENCES, FeatureSpec
from leadlens.operators import embeddings
from leadlens.operators.categories import CategoryIndex, build_hashed_crosses
from leadlens.operators.interactions import cross_features, compute_factorization_terms
from leadlens.operators.scaling import MedianImputer, Standardizer
from leadlens.operators.tokens import TokenIndex
from leadlens.plans import encoding
from leadlens.runtime import BROADCAST_LIMIT_SETTING
from leadlens.sources.tables import read_table
from tests.support import create_df, read_records, shuffle_sizes, collect_sorted_tuples


def murmur3(data: bytes, state: int = 42) -> int:
    """Return the signed 32-bit x86 MurmurHash3 of the input bytes."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def bucket_counts(text, num_buckets):
    tokens = re.split(r"\s", (text or "").lower(), flags=re.ASCII)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return Counter(murmur3(token.encode()) % num_buckets for token in tokens)


def make_idf_function(users, column, num_buckets):
    doc_freq = Counter(
        bucket for user in users for bucket in bucket_counts(user[column], num_buckets)
    )
    return lambda bucket: math.log((len(users) + 1) / (doc_freq[bucket] + 1))


def test_scoring_user_tf_idf_matches_reference(spark, awkward_dir):
    training_users = read_records(awkward_dir, "user_features")
    scoring_users = read_records(awkward_dir, "scoring_users")
    expected = {}
    for name in TREE_SEQUENCES:
        idf = make_idf_function(training_users, name, 16)
        for user in scoring_users:
            for bucket, count in bucket_counts(user[name], 16).items():
                expected[user["row_id"], name, bucket, count] = count * idf(bucket)
    rows = encoding.tf_idf_scoring_users(spark, awkward_dir).collect()
    assert {row[:4]: row.tf_idf for row in rows} == pytest.approx(expected)


def test_category_ids_are_ordered_by_frequency_then_code_point(spark):
    rows = [(row_id, value, None) for row_id, value in enumerate([*"babc", None])]
    df = create_df(spark, "id int, c string, empty string", rows)
    encoded_df = CategoryIndex.fit(df, ["c", "empty"]).encode(df)
    assert [
        ids for _, ids in collect_sorted_tuples(encoded_df, "id", "category_ids")
    ] == [[0, 0], [1, 0], [0, 0], [2, 0], [3, 0]]


def test_sequences_are_truncated_padded_and_lowercased(spark, tmp_path, lookup_path):
    TokenIndex.fit(
        create_df(spark, "model_value string", [("a a a a a a B b",)]), ["model_value"]
    ).save(str(tmp_path))
    index = TokenIndex.load(spark, str(tmp_path))
    df = create_df(
        spark, "id int, model_value string", [(1, "A  zz"), (2, "b a b a"), (3, None)]
    )
    assert index.capacities == {"model_value": 101}
    assert collect_sorted_tuples(
        index.id_lists(df, "id", {"model_value": 3}), "id", "token_ids", "dropped"
    ) == [
        (1, [2, 1, 0], 0),
        (2, [3, 2, 3], 1),
        (3, [0, 0, 0], 0),
    ]


def test_imputer_uses_lower_median(spark, tmp_path):
    df = create_df(
        spark,
        "a double, b double",
        [(0.0, None), (None, 0.0), (1.0, math.nan), (5.0, math.inf)],
    )
    MedianImputer.fit(df, ["a", "b"]).save(spark, str(tmp_path / "medians.json"))
    imputed_df = MedianImputer.load(spark, str(tmp_path / "medians.json")).fill(df)
    assert collect_sorted_tuples(imputed_df) == [(1.0, None)] * 3 + [(5.0, None)]


def test_standardizer_handles_constant_and_empty_columns(spark):
    schema = "id int, a double, constant double, empty double"
    training_df = create_df(
        spark,
        schema,
        [(1, 1.0, 0.1, None), (2, 3.0, 0.1, math.nan), (3, None, 0.1, None)],
    )
    scaler = Standardizer.fit(training_df, ["a", "constant", "empty"])
    scores_df = scaler.z_scores(create_df(spark, schema, [(9, 5.0, 7.0, 1.0)]), "id")
    assert collect_sorted_tuples(scores_df) == [
        (9, "a", 3.0),
        (9, "constant", 0.0),
        (9, "empty", None),
    ]


def test_hashed_crosses_cover_all_pairs_with_balanced_bins(spark):
    df = spark.range(3000).select(
        "id", *((col("id") % size).alias(f"c{size}") for size in (97, 89, 83))
    )
    df = df.withColumn("unknown", lit(None).cast("int"))
    crosses = build_hashed_crosses(df, "id", df.columns[1:]).toPandas()
    row_crosses = crosses[crosses.id == 100].sort_values("pair_no")
    assert list(row_crosses.crossed) == [
        f"{first}_{second}" for first, second in combinations([3, 11, 17, 0], 2)
    ]
    assert (crosses.slot == 128 * crosses.pair_no + crosses.bin).all()
    distinct_crosses = crosses.drop_duplicates(["crossed", "bin"])
    assert distinct_crosses.crossed.is_unique and set(distinct_crosses.bin) == set(
        range(128)
    )
    assert distinct_crosses.bin.value_counts().max() <= 2 * len(distinct_crosses) / 128


@pytest.fixture
def vectors(spark):
    rows = [
        ("item", 0, [1.0, 2.0]),
        ("item", 2, [5.0, 6.0]),
        ("age", 0, [3.0, 1.0]),
        ("age", 2, [2.0, 0.0]),
    ]
    return create_df(spark, "column_name string, id int, vector array<double>", rows)


def test_mean_pooling_includes_padding(spark, vectors, lookup_path):
    encoded_df = create_df(spark, "key int, token_ids array<int>", [(1, [2, 0, 2, 2])])
    lengths = {"item": 2, "age": 2}
    pooled_df = embeddings.mean_pool_embeddings(encoded_df, "key", lengths, vectors)
    assert collect_sorted_tuples(pooled_df) == [
        (1, "age", 0, 2.0),
        (1, "age", 1, 0.0),
        (1, "item", 0, 3.0),
        (1, "item", 1, 4.0),
    ]
    products_df = embeddings.pool_aligned_products(
        encoded_df, "key", lengths, {"item": ["item", "age"]}, vectors
    )
    assert collect_sorted_tuples(products_df) == [
        (1, "item", 0, 6.0),
        (1, "item", 1, 0.0),
    ]


def test_large_embedding_table_shuffles_only_rare_vectors(spark, setting):
    column_name_expr = "explode(array('item', 'age')) AS column_name"
    vector_expr = "array(sin(id + 1), cos(id)) AS vector"
    embeddings_df = spark.range(500).selectExpr(
        column_name_expr, "int(id)", vector_expr
    )
    token_ids_expr = "transform(sequence(0, 79), place -> int(if(place = 0, id % 500, pmod(hash(id, place), 5)))) AS token_ids"
    encoded_df = spark.range(2000).selectExpr("id AS key", token_ids_expr)
    lengths = {"item": 40, "age": 40}
    broadcast_df = embeddings.pool_aligned_products(
        encoded_df, "key", lengths, {"item": ["item", "age"]}, embeddings_df
    )
    setting(BROADCAST_LIMIT_SETTING, "2000")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_df = embeddings.pool_aligned_products(
        encoded_df, "key", lengths, {"item": ["item", "age"]}, embeddings_df
    )
    assert sum(map(sum, shuffle_sizes(shuffled_df))) < 4 * sum(
        map(sum, shuffle_sizes(broadcast_df))
    )
    assert collect_sorted_tuples(shuffled_df) == collect_sorted_tuples(broadcast_df)


def test_category_vectors_are_concatenated_in_column_order(spark, vectors):
    def embed_categories(item, age):
        df = create_df(spark, "key int, item int, age int", [(1, item, age)])
        return collect_sorted_tuples(
            embeddings.category_vectors(df, "key", ["item", "age"], vectors),
            "pos",
            "value",
        )

    assert embed_categories(2, None) == [(0, 5.0), (1, 6.0), (2, 3.0), (3, 1.0)]
    with pytest.raises(Exception, match="no vector for id 7 of age"):
        embed_categories(2, 7)


def test_factorization_terms_match_pairwise_sum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    df = create_df(
        spark, "id int, x array<double>", [(1, list(x)), (2, [0, 0, 0.3, 0, 0, 0])]
    )
    dense_row, single_feature_row = sorted(
        compute_factorization_terms(df, "id", col("x"), 0.1, weights, factors).collect()
    )
    pairwise_sum = sum(
        x[i] * x[j] * factors[i] @ factors[j] for i, j in combinations(range(6), 2)
    )
    assert dense_row[1:] == pytest.approx(
        (
            0.1 + x @ weights,
            pairwise_sum,
            1 / (1 + math.exp(-0.1 - x @ weights - pairwise_sum)),
        )
    )
    assert single_feature_row.pair_term == 0


def test_cross_layers(spark):
    crossed = cross_features(
        col("x"), np.ones((2, 2)), np.array([[0.0, 0.0], [1.0, 0.0]])
    )
    assert create_df(spark, "x array<double>", [([1.0, 2.0],)]).select(crossed).first()[
        0
    ] == [17.0, 32.0]
