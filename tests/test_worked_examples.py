"""Check jobs against hand-computed results on small inputs. All users, sites and model responses are synthetic."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from leadlens.columns import PACKED_FAMILIES
from leadlens.plans import domains, evaluation, live_rooms, packed, users
from leadlens.sources import schemas
from tests.support import arrow_table, collect_sorted_tuples

JUNE = datetime(2025, 6, 15)
MAY = datetime(2025, 5, 31)
USERS = [
    {
        "uid": "b",
        "sex": "F",
        "score_1": 0.5,
        "score_2": 0.5,
        "score_3": 0.0,
        "score_4": 1.0,
        "regged": 1,
        "paid": 0,
    },
    {
        "uid": "a",
        "sex": "f",
        "score_1": 0.501,
        "score_2": 0.0,
        "score_3": 0.0,
        "score_4": 2.0,
    },
    {
        "uid": "Z",
        "sex": "",
        "score_1": 0.9,
        "score_2": 1.0,
        "score_3": 0.0,
        "regged": 1,
        "ordered": 1,
    },
    {
        "uid": "c",
        "sex": "F",
        "score_1": math.nan,
        "host_0009": "X  y",
        "host_date_0009": "1 2",
        "host_fre_0009": "3",
    },
    {"uid": "d", "score_1": math.inf, "label_0009": "A\tB", "label_date_0009": "1 2"},
    {"uid": "e", "keypress_30": "1", "keypress_90": "# 2", "paid": 1},
]
NEW_USERS = [
    {"sex": "M", "host_1019": "x new NEW"},
    {"sex": "M", "keypress_60": "x"},
    {"sex": "F"},
    {},
]
SAMPLES = [{"products": "a a a B "}] * 5 + [{"products": "B b ", "rules": "r"}]
MODEL_RESPONSES = [
    (1, "A.test|first", "car", MAY),
    (2, "a.test|second", "loan or car loan", JUNE),
    (3, "b.test|failed", None, JUNE),
]
VISITS = [
    (1, "u", "www.A.test", JUNE),
    (1, "u", "www.A.test", JUNE),
    (2, "u", "b.test", JUNE),
    (3, "u", None, JUNE),
    (4, "u", "a.test", MAY),
    (5, None, "m.b.test", MAY),
    (6, "v", "local", MAY),
]
SITES = [
    (1, "a.test", "second"),
    (2, "B.test", "old"),
    (3, "b.test", "new"),
    (4, "b.test", None),
]
ROOM_IDS_HTML = "room_id%22%3A%22007%22 ROOM_ID%22%3A%221%22 room_id%22%3A%22x%22 <!-- room_id%22%3A%22007%22 -->"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "user_features": (schemas.USER_FEATURES, USERS),
        "scoring_users": (schemas.SCORING_USERS, NEW_USERS),
        "packed_samples": (
            ", ".join(
                ["sample_id long", *(f"{name} string" for name in PACKED_FAMILIES)]
            ),
            SAMPLES,
        ),
        "domain_replies": (schemas.DOMAIN_REPLIES, MODEL_RESPONSES),
        "host_visits": (
            "visit_id long, uid string, host string, visited_at timestamp_ntz",
            VISITS,
        ),
        "web_domains": ("row_id long, main_domain string, site_name string", SITES),
        "taxonomy_terms": (
            "line_no long, feature string",
            [(1, "car"), (2, "car loan"), (3, "loan")],
        ),
        "live_pages": ("page_id long, html string", [(1, ROOM_IDS_HTML), (2, None)]),
        "documents": ("doc_id long, text string", [(1, "B a, a. it's É"), (2, None)]),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in tables.items():
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(arrow_table(schema, records), path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def by_name(spark, folder):
    return lambda job: {
        name: tuple(values) for name, *values in job(spark, folder).collect()
    }


def test_preview_orders_by_code_point(spark, folder):
    expected = [("Z", ""), ("a", "f"), ("b", "F"), ("c", "F"), ("d", None)]
    assert (
        collect_sorted_tuples(users.preview_users(spark, folder), "uid", "sex")
        == expected
    )


def test_nan_is_missing_but_infinity_and_empty_string_are_present(by_name):
    counts = by_name(users.column_completeness)
    expected = {
        "uid": (6, 0),
        "sex": (4, 2),
        "score_1": (4, 2),
        "paid": (2, 4),
        "kid": (0, 6),
    }
    assert {name: counts[name] for name in expected} == expected


def test_cardinality_is_case_sensitive_and_counts_empty_string(by_name):
    cardinalities = by_name(users.category_cardinality)
    assert (
        cardinalities["sex"] == (3, 5, 2)
        and cardinalities["kid"] == (0, 2, 1)
        and len(cardinalities) == 17
    )


def test_sequence_alignment_splits_on_spaces_only(spark, folder):
    expected = [("c", "host_0009", 2, 2, 1), ("d", "label_0009", 1, 2, None)]
    assert (
        collect_sorted_tuples(users.check_sequence_alignment(spark, folder)) == expected
    )


def test_unseen_rates_share_vocabulary_within_token_family(by_name):
    rates = by_name(users.unseen_value_rates)
    assert rates["sex"] == rates["host_1019"] == (3, 2, 1, 2 / 3)
    assert rates["keypress_60"] == (1, 1, 1, 1.0) and rates["kid"] == (0, 0, 0, None)


def test_merged_families_keep_a_separator_for_each_null(spark, folder):
    merged_df = users.merge_token_families(spark, folder).filter("uid = 'e'")
    assert collect_sorted_tuples(
        merged_df, "keypress", "insurances", "model_value", "label"
    ) == [("1  # 2 ", " ", "", "[0 0 1]")]


def test_vocabulary_requires_min_token_count_of_six(spark, folder, by_name):
    expected = [
        ("products", "", 6, 2),
        ("products", "B", 6, 3),
        ("products", "a", 15, 1),
    ]
    assert collect_sorted_tuples(packed.token_vocabulary(spark, folder)) == expected
    sizes = by_name(packed.vocabulary_sizes)
    assert sizes["products"] == (3, 103, 6) and sizes["rules"] == sizes["keypress"] == (
        0,
        100,
        6,
    )


def test_room_ids_preserve_leading_zeros_and_duplicates(spark, folder):
    assert collect_sorted_tuples(live_rooms.extract_room_ids(spark, folder)) == [
        (1, 1, "007"),
        (1, 2, "007"),
    ]


def test_interest_tags_use_latest_response_per_domain(spark, folder):
    assert collect_sorted_tuples(domains.user_interest_tags(spark, folder)) == [
        ("u", "car", 1, 1, 1 / 3),
        ("u", "loan", 1, 1, 1 / 3),
    ]


def test_failed_request_leaves_domain_in_backlog(by_name):
    assert by_name(domains.unclassified_domain_backlog) == {
        "b.test": (2, 1, "new"),
        "local": (1, 1, None),
    }


def test_sites_without_response_get_empty_category(spark, folder):
    categories = collect_sorted_tuples(
        domains.attach_site_classes(spark, folder), "row_id", "category"
    )
    assert categories == [(1, "car|loan"), (2, ""), (3, ""), (4, "")]


def test_focal_loss_downweights_easy_examples(by_name):
    loss_at_half = 0.5 * 0.5**3 * math.log(2)
    regged_loss = (
        loss_at_half - 0.5 * 0.501**3 * math.log(0.499) - 0.5 * 0.1**3 * math.log(0.9)
    ) / 3
    expected = {
        "regged": regged_loss,
        "ordered": loss_at_half / 3,
        "paid": 0.0,
        "all": regged_loss + loss_at_half / 3,
    }
    assert by_name(evaluation.focal_loss) == {
        task: (3, pytest.approx(loss)) for task, loss in expected.items()
    }


def test_auc_treats_scores_between_adjacent_thresholds_as_ties(by_name):
    # 0.5 and 0.501 both lie between 99/199 and 100/199. With all tasks pooled, each positive at 0.5
    # ranks above four negatives and ties with two.
    expected = {
        "regged": (2, 1, 0.75),
        "ordered": (1, 2, 1.0),
        "paid": (0, 3, None),
        "all": (3, 6, 17 / 18),
    }
    assert by_name(evaluation.thresholded_auc) == {
        task: pytest.approx(row) for task, row in expected.items()
    }


def test_squared_errors_skip_users_missing_either_score(spark, folder):
    main_mse, aux_mse = (0.25 + 0.501**2) / 2, 2.0
    (errors,) = collect_sorted_tuples(evaluation.dual_output_errors(spark, folder))
    assert errors == pytest.approx(
        (2, math.sqrt(main_mse), math.sqrt(aux_mse), 0.9 * main_mse + 0.1 * aux_mse)
    )
