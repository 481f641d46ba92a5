"""Run every query on empty tables and on synthetic tables with nulls, duplicates and column name collisions."""

import pytest

from leadlens.llm import queries
from tests.llm.support import BLANK_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples

QUERIES = [
    queries.near_duplicate_classes,
    queries.language_model_scores,
    queries.secret_report,
    queries.toxicity_scores,
    queries.license_report,
    queries.contamination_flags,
    queries.shard_assignments,
    queries.language_mixture,
]
TEXTS = [
    *BLANK_TEXTS,
    "a",
    "a",
    "\0 😀",
    "x" * 2_000_000,
    " ".join(generate_words(0, 30_000)),
]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            (*row, "en" if row[0] % 2 else None, None, None)
            for row in [*enumerate(TEXTS), (3, "a")]
        ]
        + [(None,) * 5],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(3, 1, 1), (3, 1, 0), (7, 1, 0), (1, None, None), (None, 1, 1)],
    ),
    "benchmark": (
        "item_id long, text string",
        [(None, "a b c d e f"), (1, None), (1, "")],
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def case(spark, request, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    is_empty = request.param == "empty"
    for name, (schema, rows) in TABLES.items():
        documents(spark, [] if is_empty else rows, schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder), set() if is_empty else set(range(len(TEXTS)))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_result_for_every_non_null_doc_id(spark, case, query):
    folder, expected_ids = case
    assert {row[0] for row in collect_sorted_tuples(query(spark, folder))} - {
        None
    } == expected_ids
