"""Explicit schemas for CSV, Excel and streaming inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from leadlens.columns import CATEGORICALS, LABELS, NUMERICS, SEQUENCES


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


_FEATURES = fields(DoubleType(), *NUMERICS) + fields(
    StringType(), *CATEGORICALS, *SEQUENCES
)

USER_FEATURES = StructType(
    fields(StringType(), "uid") + _FEATURES + fields(IntegerType(), *LABELS)
)

SCORING_USERS = StructType(
    fields(LongType(), "row_id")
    + fields(StringType(), "uid")
    + fields(TimestampNTZType(), "snapshot_at")
    + _FEATURES
)

HOST_VISITS = StructType(
    fields(LongType(), "visit_id")
    + fields(StringType(), "uid", "host", "category", "province_code")
    + fields(TimestampNTZType(), "visited_at")
    + fields(IntegerType(), "p_date")
)

OUTREACH_LOG = StructType(
    fields(LongType(), "event_id")
    + fields(StringType(), "uid", "event_type", "product_line", "product")
    + fields(TimestampNTZType(), "event_at", "received_at")
    + fields(IntegerType(), "duration", "interact", "say_count", "hangup")
    + fields(StringType(), "keypress", "rule_name", "semantic", "intent_label")
)

DOMAIN_REPLIES = StructType(
    fields(LongType(), "reply_id")
    + fields(StringType(), "content", "result")
    + fields(TimestampNTZType(), "replied_at")
)

LIVE_PAGES = StructType(
    fields(LongType(), "page_id")
    + fields(StringType(), "url")
    + fields(TimestampNTZType(), "fetched_at")
    + fields(StringType(), "html")
)
