"""Column names and feature groups of the wide user table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, NumericType, StringType

# Outreach event types, their product lines, and the site categories in the visit feed.
ACTIONS = ("send", "click", "call", "pick", "call_send", "call_click")
PRODUCT_LINES = ("insure", "loan")
SITE_CATEGORIES = ("ins", "loan", "credit", "car", "pro", "edu", "inv", "health")
ALL_SITES = "all"

# Trailing windows, in days.
OUTREACH_WINDOWS = (30, 60, 90, 180)
VISIT_WINDOWS = (10, 20, 30)
CALL_WINDOWS = (30, 60, 90, 120)
INSURANCE_WINDOWS = (180, 360)

# Ten-day age buckets, named by their inclusive bounds (e.g. "1019" is 10 to 19 days old).
SPAN_DAYS = 10
SPANS = ("0009", "1019", "2029")
SPAN_STATISTICS = ("avg", "sd", "cv")
CALL_MEASURES = (
    "duration",
    "interact",
    "say_count",
    "freq_hangup_1",
    "freq_hangup_2",
    "hangup_1_prob",
)

# Conversion funnel steps in order: registration, order, payment.
LABELS = ("regged", "ordered", "paid")
FIRST_FUNNEL_STEP = LABELS[0]

PARTNER_SCORES = tuple(f"score_{number}" for number in range(1, 9))
ZERO_AS_MISSING_COLUMNS = ("new_age", "active_duration", "avg_price")


def _build_outreach_columns() -> tuple[str, ...]:
    names = []
    for event_type in (
        f"{action}_{product_line}"
        for action in ACTIONS
        for product_line in PRODUCT_LINES
    ):
        names += [f"{event_type}_{days}" for days in OUTREACH_WINDOWS] + [
            f"days_since_{event_type}_date"
        ]
    return tuple(names)


def _build_visit_columns() -> tuple[str, ...]:
    names = []
    for suffixes in (
        VISIT_WINDOWS,
        [f"{statistic}_30" for statistic in SPAN_STATISTICS],
    ):
        names += [
            f"fre_{site}_host_{suffix}"
            for site in (ALL_SITES, *SITE_CATEGORIES)
            for suffix in suffixes
        ]
        names += [
            f"{site}_fre_rate_{suffix}"
            for site in SITE_CATEGORIES
            for suffix in suffixes
        ]
    return tuple(names)


OUTREACH_NUMERICS = _build_outreach_columns()
PROFILE_NUMERICS = ("city_level", *ZERO_AS_MISSING_COLUMNS, *PARTNER_SCORES)
VISIT_NUMERICS = _build_visit_columns()
CALL_NUMERICS = tuple(
    f"{measure}_{days}" for measure in CALL_MEASURES for days in CALL_WINDOWS
)
LOG_NUMERICS = OUTREACH_NUMERICS + VISIT_NUMERICS + CALL_NUMERICS
NUMERICS = OUTREACH_NUMERICS + PROFILE_NUMERICS + VISIT_NUMERICS + CALL_NUMERICS

# Device, location, demographic and financial attributes, in schema order.
CATEGORICALS = (
    "phone_model",
    "browser_family",
    "os_family",
    "device_brand",
    "city_code",
    "province_code",
    "sex",
    "hashouse",
    "social",
    "overdue",
    "tax",
    "married",
    "benke",
    "kid",
    "income",
    "consumption",
    "shebao",
)

# Token sequence columns in schema order, mapped to their input length in the neural models.
SEQUENCE_LENGTHS = {
    **{
        f"{prefix}_{span}": 10
        for prefix in ("host", "host_date", "host_fre")
        for span in SPANS
    },
    **{
        f"{prefix}_{span}": 3
        for prefix in ("label", "label_date")
        for span in SPANS[:2]
    },
    "clicked_products_0009": 3,
    "clicked_products_date_0009": 3,
    "sms_sent_products_0009": 10,
    "sms_sent_products_1019": 9,
    "sms_sent_products_date_0009": 10,
    "sms_sent_products_date_1019": 9,
    "called_products_0009": 10,
    "called_products_1019": 6,
    "called_products_date_0009": 10,
    "called_products_date_1019": 6,
    "picked_products_0009": 3,
    "picked_products_date_0009": 3,
    "outbound_sent_products_0009": 3,
    "outbound_sent_products_date_0009": 3,
    **{
        f"{field}_{days}": 3
        for field in ("keypress", "rule_name")
        for days in CALL_WINDOWS
    },
    "semantic_30": 3,
    "semantic_60": 3,
    "semantic_90": 5,
    "semantic_120": 5,
    "model_value": 3,
    "set_all_ins_host_180": 5,
    "set_all_ins_host_360": 4,
}
SEQUENCES = tuple(SEQUENCE_LENGTHS)

# Sequences in a family share a vocabulary. The first marker that is a substring of the column name sets its family.
FAMILY_MARKERS = {
    "set_": "insurances",
    "host_": "hosts",
    "products_": "products",
    "label_": "labels",
    "keypress_": "keypress",
    "rule_name_": "rules",
    "semantic_": "semantics",
}
DEFAULT_FAMILY = "model_value"
FAMILIES = (
    "hosts",
    "products",
    "labels",
    "keypress",
    "rules",
    "semantics",
    "insurances",
    DEFAULT_FAMILY,
)


def family_of(sequence: str) -> str:
    """Return the token family of a sequence column."""
    return next(
        (family for marker, family in FAMILY_MARKERS.items() if marker in sequence),
        DEFAULT_FAMILY,
    )


def get_companion_column(item_column: str, kind: str) -> str:
    """Return the name of an item sequence's age (``date``) or visit count (``fre``) column."""
    prefix, _, span = item_column.rpartition("_")
    return f"{prefix}_{kind}_{span}"


# Maps each item sequence to its group of positionally aligned columns, starting with the item column itself.
ALIGNED_GROUPS = {
    item: tuple(
        name
        for name in (
            item,
            get_companion_column(item, "date"),
            get_companion_column(item, "fre"),
        )
        if name in SEQUENCES
    )
    for item in SEQUENCES
    if get_companion_column(item, "date") in SEQUENCES
}

TREE_SEQUENCES = tuple(name for name in SEQUENCES if family_of(name) != "insurances")
LOG_SEQUENCES = tuple(name for name in SEQUENCES if family_of(name) != DEFAULT_FAMILY)

# The packed export omits the host and call-grade sequences, and serializes its numeric features as a single string.
PACKED_FAMILIES = (
    "products",
    "insurances",
    "keypress",
    "rules",
    "semantics",
    DEFAULT_FAMILY,
)
PACKED_SEQUENCE_LENGTHS = {
    name: length
    for family in PACKED_FAMILIES
    for name, length in SEQUENCE_LENGTHS.items()
    if family_of(name) == family
}
PACKED_NUMERIC_WIDTH = 230


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns, grouped by feature type."""

    numerics: tuple[str, ...] = ()
    categoricals: tuple[str, ...] = ()
    sequences: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names: numeric, then categorical, then sequence features."""
        return (*self.numerics, *self.categoricals, *self.sequences)

    def check(self, df: DataFrame) -> None:
        """Validate the schema, raising ``ValueError`` if a feature column is missing or has an incompatible type."""
        types = {field.name: field.dataType for field in df.schema}
        missing = [name for name in self.columns if name not in types]
        if missing:
            raise ValueError(f"input lacks feature columns: {', '.join(missing)}")
        groups = (
            (self.numerics, NumericType),
            (self.categoricals, AtomicType),
            (self.sequences, StringType),
        )
        mistyped = [
            name
            for names, expected in groups
            for name in names
            if not isinstance(types[name], expected)
        ]
        if mistyped:
            raise ValueError(
                f"feature columns have a type that does not suit their role: {', '.join(mistyped)}"
            )


ALL_FEATURES = FeatureSpec(NUMERICS, CATEGORICALS, SEQUENCES)
TREE_FEATURES = FeatureSpec(NUMERICS, CATEGORICALS, TREE_SEQUENCES)
LOG_FEATURES = FeatureSpec(LOG_NUMERICS)
