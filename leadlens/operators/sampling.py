"""Deterministic random samples, splits and folds of exact size.

Rows are ordered by a seeded hash of their unique key, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from leadlens.functions.arrays import item_at, literal_array

SEED = 42
TRAIN = "train"
TEST = "test"
VALID = "valid"

# Only a histogram of the hashes is collected to the driver. These two constants bound its size.
MAX_STRATA = 1000
_BUCKET_BITS = 12

# Maps stratum sizes to each stratum's cut points, expressed as the number of rows before each cut.
CutRule = Callable[[list[int]], list[list[int]]]


def seeded_hash(key: str, seed: int = SEED) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the key and the seed."""
    return xxhash64(lit(seed), key)


def limit_by_key(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the ``num_rows`` rows with the lowest keys. Each task emits only its local top N."""
    return df.orderBy(key).limit(num_rows)


def sample_rows(
    df: DataFrame, key: str, num_rows: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``num_rows`` rows without replacement (all rows if fewer), numbered by ``draw_no``."""
    hashed = df.select(
        seeded_hash(key, seed).alias("draw"),
        col(key).alias("key"),
        struct("*").alias("row"),
    )
    sample = (
        hashed.orderBy("draw", "key")
        .limit(num_rows)
        .agg(sort_array(collect_list(struct("*"))).alias("lots"))
    )
    return sample.select(posexplode("lots.row")).select(
        (col("pos") + 1).alias("draw_no"), "col.*"
    )


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    fraction: Fraction = Fraction(1, 5),
    held_out: str = TEST,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``held_out`` for ``fraction`` of the rows (rounded up), ``train`` for the rest.

    Holdout rows are allocated to strata by the largest remainder method, with ties going to the lowest stratum.
    ``stratum_rows`` and ``stratum_held_out`` hold the total and holdout row counts of each row's stratum.
    """

    def allocate_holdout(sizes: list[int]) -> list[list[int]]:
        quotas = [math.floor(size * fraction) for size in sizes]
        by_remainder = sorted(
            range(len(sizes)), key=lambda index: quotas[index] - sizes[index] * fraction
        )
        for index in by_remainder[: math.ceil(sum(sizes) * fraction) - sum(quotas)]:
            quotas[index] += 1
        return [[count] for count in quotas]

    assignment = _assign_splits(df, key, strata, allocate_holdout, seed)
    split = when(assignment.part == 0, held_out).otherwise(TRAIN)
    return df.withColumns(
        {
            "split": split,
            "stratum_rows": assignment.stratum_rows,
            "stratum_held_out": assignment.cuts[0],
        }
    )


def shuffle_split(
    df: DataFrame, key: str, train_rows: int, held_out: str = VALID, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``train`` for ``train_rows`` random rows (all if fewer), ``held_out`` for the rest."""
    assignment = _assign_splits(
        df, key, (), lambda sizes: [[min(train_rows, size)] for size in sizes], seed
    )
    return df.withColumn("split", when(assignment.part == 0, TRAIN).otherwise(held_out))


def stratified_folds(
    df: DataFrame, key: str, strata: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Fold sizes differ by at most one, both overall and within each stratum."""

    def compute_fold_cuts(sizes: list[int]) -> list[list[int]]:
        cuts = []
        for size, offset in zip(sizes, accumulate(sizes, initial=0)):
            extra_rows = Counter(
                (offset + i) % num_folds for i in range(size % num_folds)
            )
            cuts.append(
                list(
                    accumulate(
                        size // num_folds + extra_rows[fold]
                        for fold in range(num_folds - 1)
                    )
                )
            )
        return cuts

    return df.withColumn(
        "fold", _assign_splits(df, key, strata, compute_fold_cuts, seed).part
    )


class _Stratum(NamedTuple):
    """A stratum's JSON-encoded column values and its hash histogram (sorted buckets and their row counts)."""

    name: str
    buckets: list[int]
    counts: list[int]

    def locate(self, rank: int) -> tuple[int, int]:
        """Convert a rank within the stratum to ``(bucket, rank within the bucket)``. Both ranks are 1-based."""
        cumulative_counts = list(accumulate(self.counts))
        index = bisect_left(cumulative_counts, rank)
        return self.buckets[index], rank - cumulative_counts[index] + self.counts[index]


class _SplitAssignment(NamedTuple):
    """Expressions for a row's split index (the number of cuts before it) and its stratum's size and cut points."""

    part: Column
    stratum_rows: Column
    cuts: Column


def _assign_splits(
    df: DataFrame, key: str, columns: Sequence[str], cut_rule: CutRule, seed: int
) -> _SplitAssignment:
    """Split each stratum, in hash order, at the cut points returned by ``cut_rule``.

    Avoids sorting, shuffling or joining the full table. A hash histogram locates the narrow bucket containing each
    cut, only that bucket is ranked, and each row's hash is then compared with the last hash before each cut.
    """
    stratum_key = struct(lit(0).alias("_all"), *columns)
    row_hash = seeded_hash(key, seed)
    strata = _collect_stratum_histograms(df, stratum_key, row_hash)
    sizes = [sum(stratum.counts) for stratum in strata]
    cuts = cut_rule(sizes)

    names = literal_array(stratum.name for stratum in strata)
    stratum_no = (array_position(names, to_json(stratum_key)) - 1).cast("int")
    positions = [
        [stratum.locate(cut) for cut in stratum_cuts if cut]
        for stratum, stratum_cuts in zip(strata, cuts)
    ]
    bounds = _get_hashes_at_ranks(
        df.select(stratum_no.alias("stratum_no"), row_hash.alias("draw")), positions
    )

    row_cuts = item_at(cuts, stratum_no, "array<bigint>")
    upper_bounds = F.filter(
        item_at(bounds, stratum_no, "array<bigint>"), lambda bound: row_hash <= bound
    )
    return _SplitAssignment(
        array_size(row_cuts) - array_size(upper_bounds),
        item_at(sizes, stratum_no, "bigint"),
        row_cuts,
    )


def _hash_bucket(row_hash: Column | str) -> Column:
    return shiftright(row_hash, 64 - _BUCKET_BITS)


def _collect_stratum_histograms(
    df: DataFrame, stratum_key: Column, row_hash: Column
) -> list[_Stratum]:
    """Collect the hash histogram of each stratum, ordered by stratum key."""
    counts = df.groupBy(
        stratum_key.alias("stratum"), _hash_bucket(row_hash).alias("bucket")
    ).count()
    strata = counts.groupBy("stratum").agg(
        sort_array(collect_list(struct("bucket", "count"))).alias("bars")
    )
    rows = (
        strata.orderBy("stratum")
        .select(to_json("stratum"), "bars.bucket", "bars.count")
        .take(MAX_STRATA + 1)
    )
    if len(rows) > MAX_STRATA:
        raise ValueError(
            f"the rows form more than {MAX_STRATA} strata; stratify by labels"
        )
    return [_Stratum(*row) for row in rows]


def _get_hashes_at_ranks(
    hashes: DataFrame, positions: list[list[tuple[int, int]]]
) -> list[list[int]]:
    """Return each stratum's hashes at the given ``(bucket, rank within the bucket)`` positions."""
    position_structs = [
        [{"bucket": bucket, "rank": rank} for bucket, rank in pairs]
        for pairs in positions
    ]
    stratum_positions = item_at(
        position_structs, "stratum_no", "array<struct<bucket: bigint, rank: int>>"
    )
    ranked = (
        hashes.withColumn("bucket", _hash_bucket("draw"))
        .filter(array_contains(stratum_positions["bucket"], col("bucket")))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("stratum_no", "bucket").orderBy("draw")
            ),
        )
    )
    matched_rows = ranked.filter(
        array_contains(stratum_positions, struct("bucket", "rank"))
    ).collect()
    hash_by_position = {
        (row.stratum_no, row.bucket, row.rank): row.draw for row in matched_rows
    }
    return [
        [hash_by_position[stratum_no, *pair] for pair in pairs]
        for stratum_no, pairs in enumerate(positions)
    ]
