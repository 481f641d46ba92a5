import math
from datetime import date, datetime
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from leadlens import columns
from leadlens.functions import dates, numbers, text, web
from leadlens.functions.arrays import column_array, literal_array
from leadlens.sources import schemas
from leadlens.sources.tables import read_table
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected value."""

    def assert_cases(expression, value_type, cases):
        input_df = create_df(
            spark, f"value {value_type}", [(value,) for value, _ in cases]
        )
        results = [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ]
        assert results == [expected for _, expected in cases]

    return assert_cases


@pytest.mark.parametrize(
    "table",
    [
        "user_features",
        "scoring_users",
        "host_visits",
        "outreach_log",
        "domain_replies",
        "live_pages",
    ],
)
def test_declared_schemas_match_tables(spark, tiny_dir, table):
    assert (
        read_table(spark, tiny_dir, table).schema.simpleString()
        == getattr(schemas, table.upper()).simpleString()
    )


def test_column_groups(tiny_dir):
    groups = (
        columns.NUMERICS,
        columns.LOG_NUMERICS,
        columns.SEQUENCES,
        columns.TREE_SEQUENCES,
        columns.ALIGNED_GROUPS,
    )
    assert list(map(len, groups)) == [198, 186, 42, 40, 12]
    packed_columns = pq.read_schema(f"{tiny_dir}/packed_samples.parquet").names
    assert [name for name in packed_columns if name in columns.SEQUENCES] == list(
        columns.PACKED_SEQUENCE_LENGTHS
    )


def test_column_family_uses_first_matching_pattern():
    names = ["set_all_ins_host_180", "host_date_0009", "rule_name_30", "other"]
    assert list(map(columns.family_of, names)) == [
        "insurances",
        "hosts",
        "rules",
        "model_value",
    ]


def test_feature_spec_rejects_missing_and_mistyped_columns(spark):
    df = create_df(spark, "age string, city string", [])
    with pytest.raises(ValueError, match="lacks feature columns: hosts"):
        columns.FeatureSpec(sequences=("hosts",)).check(df)
    with pytest.raises(ValueError, match="role: age"):
        columns.FeatureSpec(("age",), ("city",)).check(df)


def test_arrays_handle_special_characters_in_names_and_values(spark):
    df = create_df(spark, "a int, b int", [(1, None)]).toDF("a.b", "c`d")
    literals = ["it's", '"', "\\", "保险", None]
    arrays_df = df.select(column_array(df.columns, "string"), literal_array(literals))
    assert tuple(arrays_df.first()) == (["1", None], literals)


def test_sequence_tokens(check):
    check(
        text.sequence_tokens,
        "string",
        [(" A  b\tc ", ["a", "b\tc"]), ("", []), (None, [])],
    )


def test_hashing_tokens(check):
    cases = [
        (" A  b\tc \n", ["", "a", "", "b", "c"]),
        ("", [""]),
        (None, [""]),
        (" \t\x0b", []),
        ("a\xa0b", ["a\xa0b"]),
    ]
    check(text.hashing_tokens, "string", cases)


def test_word_tokens(check):
    check(
        text.word_tokens,
        "string",
        [("Don't\x0bSTOP, É! ...", ["dont", "stop", "É"]), ("?!", []), (None, [])],
    )


def test_parse_vector(check):
    cases = [
        ("[1. 1.5e+02 ... nan]", [1, 150, 0, 0, 0]),
        ("[[ -.5\n 1d inf 1e999 +2 7]]", [-0.5, 0, 0, 0, 2]),
        ("[]", [0] * 5),
        (None, [0] * 5),
    ]
    check(lambda value: numbers.parse_vector(value, 5), "string", cases)


def test_parse_labels(check):
    malformed = [
        "[1, 0, 0]",
        "[1 0]",
        "[nan 0 0]",
        "[2 0 0]",
        "[1 0 0]\n",
        " [1 0 0]",
        None,
    ]
    check(
        numbers.parse_labels,
        "string",
        [("[1 0 1]", [1, 0, 1]), *((label, None) for label in malformed)],
    )


def test_null_and_non_finite_numbers(check):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -2.0]
    check(numbers.finite_or_zero, "double", list(zip(values, [0, 0, 0, 0, 0, -2])))
    check(numbers.known, "double", list(zip(values, [None] * 5 + [-2])))


def test_score_equal_to_threshold_is_class_zero(check):
    check(numbers.threshold_class, "double", [(0.5, 0), (0.5000001, 1), (None, None)])


def test_format_percent_rounds_half_to_even(spark):
    shares = [
        (part, total) for total in (3, 7, 16, 400, 2000) for part in range(total + 1)
    ]
    df = create_df(spark, "part bigint, total bigint", [*shares, (0, 0)])
    labels = [
        row[0]
        for row in df.select(
            numbers.format_percent(col("part"), col("total"))
        ).collect()
    ]
    assert labels == [
        f"{round(Fraction(1000 * part, total)) / 10:.1f}%" for part, total in shares
    ] + [None]


def test_compact_dates(check):
    invalid = [20250229, 20251301, 20250100, 2025063, 120250630, 0, -20250630, None]
    check(
        dates.parse_compact_date,
        "int",
        [(20240229, date(2024, 2, 29)), *((value, None) for value in invalid)],
    )
    check(dates.compact_date, "date", [(date(2024, 2, 9), 20240209)])


def test_trailing_window_boundaries_are_at_midnight(check):
    cases = [
        (datetime(2025, 7, 1), False),
        (datetime(2025, 6, 30, 23, 59, 59, 999999), True),
        (datetime(2025, 6, 1), True),
        (datetime(2025, 5, 31, 23, 59, 59, 999999), False),
    ]
    check(
        lambda timestamp: dates.in_trailing_days(timestamp, date(2025, 6, 30), 30),
        "timestamp_ntz",
        cases,
    )


def test_web_expressions(check):
    check(
        web.main_domain,
        "string",
        [("A.b.Site.test", "site.test"), ("local", "local"), (None, None)],
    )
    check(
        web.link_account_id,
        "string",
        [("/user/42/", "42"), ("/user/42", "user"), ("/", ""), ("plain", None)],
    )
    check(
        lambda name: web.build_site_key(lit("a.test"), name),
        "string",
        [("", "a.test|"), (None, None)],
    )
    check(
        web.canonical_tags,
        "array<string>",
        [(["b", "保", "B", "b"], "B|b|保"), ([], "")],
    )
