"""Build the models' wide behavioural feature table from the long-format outreach and visit feature tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws, map_from_entries, struct

from leadlens.columns import (
    ACTIONS,
    ALL_SITES,
    CALL_MEASURES,
    CALL_WINDOWS,
    INSURANCE_WINDOWS,
    LOG_NUMERICS,
    LOG_SEQUENCES,
    OUTREACH_WINDOWS,
    PRODUCT_LINES,
    SITE_CATEGORIES,
    SPAN_STATISTICS,
    SPANS,
    VISIT_WINDOWS,
    get_companion_column,
)
from leadlens.functions.arrays import column_array, literal_map, quoted
from leadlens.operators import outreach, visits
from leadlens.operators.reshape import union_all
from leadlens.runtime import run_concurrently, cut_lineage

# Substrings identifying features that are null for users with no events. All other numeric features are counts or sums.
_STATISTIC_MARKS = ("days_since", "_rate_", "_prob_", "_avg_", "_sd_", "_cv_")
_COUNTS = frozenset(
    name
    for name in LOG_NUMERICS
    if not any(marker in name for marker in _STATISTIC_MARKS)
)


def user_feature_table(
    log_df: DataFrame, host_visits: DataFrame, as_of: date, sequences: bool = True
) -> DataFrame:
    """Return one row per active user with the numeric and, optionally, sequence features derived from the logs.

    Missing counts and sums are filled with 0; other missing features remain null.
    """
    return _fill_missing_counts(
        _build_log_features(log_df, host_visits, as_of, sequences)
    )


def with_log_features(
    users: DataFrame,
    log_df: DataFrame,
    host_visits: DataFrame,
    as_of: date,
    sequences: bool = True,
) -> DataFrame:
    """Left join the :func:`user_feature_table` columns onto ``users``, replacing existing columns of the same name.

    Inactive users are retained. Both sides have one row per ``uid``, so the join key is not skewed.
    """
    features_df = _build_log_features(log_df, host_visits, as_of, sequences)
    return _fill_missing_counts(
        users.drop(*features_df.columns[1:]).join(features_df, "uid", "left")
    )


class _PivotCell(NamedTuple):
    """The row label and field that locate a wide column's value in a long-format table."""

    label: str
    field: str


@dataclass(frozen=True)
class _FeatureBlock:
    """A long-format table with at most one row per user and label (``label_columns`` concatenated with ``_``)."""

    rows: DataFrame
    label_columns: Sequence[str]
    cells: dict[str, _PivotCell]

    @property
    def labels(self) -> list[str]:
        return sorted({cell.label for cell in self.cells.values()})

    def fields(self, wide_columns: Sequence[str]) -> list[str]:
        """Return the distinct source fields for the given wide columns, in sorted order."""
        return sorted(
            {cell.field for name, cell in self.cells.items() if name in wide_columns}
        )


def _build_log_features(
    log_df: DataFrame, host_visits: DataFrame, as_of: date, sequences: bool
) -> DataFrame:
    """Build the feature blocks and pivot them to one row per user.

    Each log's recent records are deduplicated once and materialised if several blocks read them. Only the two blocks
    with much longer lookback windows scan their source log directly.
    """
    if not sequences:
        call_totals_df = outreach.compute_call_totals(log_df, as_of)
        recent_visits_df = visits.get_recent_visits(host_visits, as_of, ["category"])
        return _pivot_blocks(
            [
                _build_contact_block(log_df, as_of),
                _build_call_block(call_totals_df),
                _build_visit_block(recent_visits_df),
            ],
            LOG_NUMERICS,
        )
    shared_dfs = outreach.get_recent_calls_and_items(
        log_df, as_of
    ), visits.get_recent_visits(host_visits, as_of, ["category", "host"])
    events_df, recent_visits_df = run_concurrently(
        log_df.sparkSession, [partial(cut_lineage, df) for df in shared_dfs]
    )
    blocks = [
        _build_contact_block(log_df, as_of),
        _build_call_block(
            outreach.aggregate_call_totals(outreach.filter_answered_calls(events_df))
        ),
        _build_visit_block(recent_visits_df),
        *_build_sequence_blocks(
            events_df, recent_visits_df, visits.collect_host_sets(host_visits, as_of)
        ),
    ]
    return _pivot_blocks(blocks, LOG_NUMERICS + LOG_SEQUENCES)


def _build_contact_block(log_df: DataFrame, as_of: date) -> _FeatureBlock:
    cells = {}
    for contact_type in map("_".join, product(ACTIONS, PRODUCT_LINES)):
        cells |= {
            f"{contact_type}_{days}": _PivotCell(contact_type, f"n_{days}")
            for days in OUTREACH_WINDOWS
        }
        cells[f"days_since_{contact_type}_date"] = _PivotCell(
            contact_type, "days_since"
        )
    return _FeatureBlock(
        outreach.compute_counts_and_recency(log_df, as_of),
        ["event_type", "product_line"],
        cells,
    )


def _build_call_block(totals: DataFrame) -> _FeatureBlock:
    cells = {
        f"{measure}_{days}": _PivotCell(str(days), measure.removeprefix("freq_"))
        for measure, days in product(CALL_MEASURES, CALL_WINDOWS)
    }
    return _FeatureBlock(totals, ["window_days"], cells)


def _build_visit_block(recent_visits_df: DataFrame) -> _FeatureBlock:
    suffixes = {str(days): str(days) for days in VISIT_WINDOWS} | {
        f"{name}_30": name for name in SPAN_STATISTICS
    }
    cells = {}
    for category, (wide_suffix, long_suffix) in product(
        (ALL_SITES, *SITE_CATEGORIES), suffixes.items()
    ):
        cells[f"fre_{category}_host_{wide_suffix}"] = _PivotCell(
            category, f"fre_{long_suffix}"
        )
        cells[f"{category}_fre_rate_{wide_suffix}"] = _PivotCell(
            category, f"rate_{long_suffix}"
        )
    visit_stats_df = visits.count_visits_by_span(recent_visits_df).withColumns(
        visits.share_columns() | visits.dispersion_columns()
    )
    return _FeatureBlock(visit_stats_df, ["category"], cells)


def _build_sequence_blocks(
    events_df: DataFrame, recent_visits_df: DataFrame, host_sets_df: DataFrame
) -> Iterator[_FeatureBlock]:
    field_by_prefix = {"host": "hosts", "host_date": "ages", "host_fre": "frequencies"}
    cells = {
        f"{prefix}_{span}": _PivotCell(span, field)
        for span, (prefix, field) in product(SPANS, field_by_prefix.items())
    }
    yield _FeatureBlock(
        visits.aggregate_host_sequences(recent_visits_df), ["span"], cells
    )

    cells = {
        f"set_all_ins_host_{days}": _PivotCell(str(days), "hosts")
        for days in INSURANCE_WINDOWS
    }
    yield _FeatureBlock(host_sets_df, ["window_days"], cells)

    cells = {name: _PivotCell(name, "tokens") for name in outreach.ITEM_SEQUENCES}
    cells |= {
        get_companion_column(name, "date"): _PivotCell(name, "ages")
        for name in outreach.ITEM_SEQUENCES
    }
    yield _FeatureBlock(
        outreach.aggregate_item_sequences(events_df), ["sequence_name"], cells
    )

    cells = {name: _PivotCell(name, "tokens") for name in outreach.CALL_SEQUENCES}
    yield _FeatureBlock(
        outreach.aggregate_call_tokens(outreach.filter_answered_calls(events_df)),
        ["field", "window_days"],
        cells,
    )


def _pivot_blocks(blocks: Sequence[_FeatureBlock], columns: Sequence[str]) -> DataFrame:
    """Pivot all blocks in one shuffle instead of a chain of outer joins.

    Each (block, label) pair is assigned a unique index. A user's rows, at most one per index, are collected into a
    map keyed by that index, and each wide column is looked up in the map.
    """
    block_dfs, column_exprs, label_offset = [], {}, 0
    for block in blocks:
        index_by_label = {
            label: label_offset + index for index, label in enumerate(block.labels)
        }
        label_offset += len(index_by_label)
        numeric_fields = block.fields(LOG_NUMERICS)
        sequence_fields = block.fields(LOG_SEQUENCES)
        block_dfs.append(
            block.rows.select(
                "uid",
                literal_map(index_by_label, "int")[
                    concat_ws("_", *block.label_columns)
                ].alias("row_no"),
                column_array(numeric_fields, "double").alias("numbers"),
                column_array(sequence_fields, "string").alias("texts"),
            )
        )
        for name, (label, field) in block.cells.items():
            element_expr = (
                f"numbers[{numeric_fields.index(field)}]"
                if field in numeric_fields
                else f"texts[{sequence_fields.index(field)}]"
            )
            column_exprs[name] = (
                f"rows[{index_by_label[label]}].{element_expr} AS {name}"
            )
    entries = collect_list(struct("row_no", struct("numbers", "texts")))
    user_maps_df = (
        union_all(block_dfs).groupBy("uid").agg(map_from_entries(entries).alias("rows"))
    )
    return user_maps_df.selectExpr("uid", *(column_exprs[name] for name in columns))


def _fill_missing_counts(wide_df: DataFrame) -> DataFrame:
    column_exprs = (
        f"zeroifnull({name}) AS {name}" if name in _COUNTS else quoted(name)
        for name in wide_df.columns
    )
    return wide_df.selectExpr(*column_exprs)
