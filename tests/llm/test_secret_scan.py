"""Tests for secret scanning. All keys and passwords here are fake."""

import hashlib
import random
import re

from leadlens.llm.queries import secret_report
from leadlens.llm.secret_scan import find_secrets
from tests.llm.support import BLANK_TEXTS, documents
from tests.support import physical_plan, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_secret_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "Api_Key",
        "secret=",
        ' = "',
        ":",
        "AKIA",
        "Q7" * 3,
        "0f3a" * 4,
        "x",
        " ",
        "\n",
        "😀é",
        "ſecret=",
    ]
    rng = random.Random(0)
    texts = [
        *BLANK_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in [*range(1, 150), 30_000]),
    ]
    documents(spark, [(*row, None) for row in enumerate(texts)], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = secret_report(spark, str(tmp_path))
    for row, text in zip(sorted(report_df.collect()), texts, strict=True):
        spans = reference_secret_spans(text)
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("live")
        ] == spans
    assert "Python" not in physical_plan(report_df)


def test_assignment_span_includes_key_and_live_span_covers_only_value(spark, tmp_path):
    documents(spark, [(1, 'é token = "Zk81mQpw03Lr"', "ann")], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert secret_report(spark, str(tmp_path)).first().spans == "assign:2:23,live:11:23"


def test_verdict_depends_on_secret_ownership(spark):
    owners_by_secret = {
        "Zk81mQpw03Lr": ["ann"] * 12,
        "hT5vB9nc2XaE": ["ann", "bo"],
        "pU7yD4sj6WgK": ["ann", "bo", None],
        "rN2eF8xq1CzM": ["ann"] * 9 + ["bo"],
        "aaaaaaaaaaab": ["cy"],
        "your_k3y_h3re": ["cy"],
    }
    occurrences = [
        (value, owner) for value, owners in owners_by_secret.items() for owner in owners
    ]
    rows = [
        (doc_id, f"password={value} token: {value}", owner)
        for doc_id, (value, owner) in enumerate(occurrences)
    ]
    secrets_df = find_secrets(documents(spark, rows, SCHEMA)).select(
        "value_sha256", "n_repositories", "n_owners", "verdict"
    )
    results_by_hash = {digest: tuple(rest) for digest, *rest in secrets_df.collect()}
    assert [
        results_by_hash[hashlib.sha256(value.encode()).hexdigest()]
        for value in owners_by_secret
    ] == [
        (12, 1, "live"),
        (2, 2, "shared"),
        (3, 3, "example"),
        (10, 2, "example"),
        (1, 1, "placeholder"),
        (1, 1, "placeholder"),
    ]


def test_vendor_tokens_and_url_credentials_are_reported_once_per_id(spark):
    text = "ghp_0123456789abcdefghijKLMN at db://me:Xy81-kq0Pz@host"
    secrets_df = find_secrets(
        documents(spark, [(1, text, "a"), (1, text, "a"), (None, text, "b")], SCHEMA)
    )
    assert collect_sorted_tuples(secrets_df, "kind", "start", "end", "verdict") == [
        ("url", 40, 50, "live"),
        ("vendor", 0, 28, "live"),
    ]


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [], SCHEMA)).collect() == []
