"""Secret scanning that classifies each candidate by how widely it occurs in the corpus.

Regex detectors find candidates, then distinct repositories and owners are counted per SHA-256 hash. A key shared by
many owners is treated as a documentation example, whereas a high-entropy key with a single owner is probably live.
Plaintext values never leave the scanning task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadlens.llm.corpus import document_id, deduplicate_by_id, text_or_empty
from leadlens.llm.expressions import let
from leadlens.runtime import cut_lineage

LIVE = "live"
EXAMPLE = "example"
SHARED = "shared"
PLACEHOLDER = "placeholder"

# Keywords commonly used in placeholder credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)


@dataclass(frozen=True)
class Detector:
    """A regex rule using leftmost non-overlapping matches. ``group`` captures the candidate and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns reported regardless of owner: assignments, cloud access keys and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Additional patterns: vendor-prefixed tokens, bearer tokens and passwords in URLs.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("bearer", r"Bearer +([A-Za-z0-9+/_.=-]+)", 1, 20),
    Detector("url", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 8),
)


@dataclass(frozen=True)
class VerdictThresholds:
    """Thresholds for classifying a value as a widely copied example or a low-entropy placeholder."""

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy_bits: float = 24.0


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    thresholds: VerdictThresholds = VerdictThresholds(),
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``kind``, offsets, ``value_sha256``, counts and ``verdict``.

    Offsets are zero-based code point positions and ``end`` is exclusive. ``start`` is the offset of the value and
    ``match_start`` that of the full match, which may include an assignment's name. ``n_repositories`` and ``n_owners``
    are corpus-wide distinct counts of ``repository_col`` and ``owner_col``. The verdict is ``example`` for a value with
    many owners, or with several owners and many repositories; otherwise ``placeholder`` if it has low entropy or a
    placeholder keyword; otherwise ``live`` for one owner, regardless of repository count, and ``shared`` for more.

    Null and empty texts have no candidates. Null counts as one owner, or as one repository within an owner. Rows with
    a null id are dropped and the rest are deduplicated by id, see :func:`deduplicate_by_id`. Other columns are ignored.
    """
    ownership_cols = xxhash64(col(repository_col)).alias("repository"), xxhash64(
        col(owner_col)
    ).alias("owner")
    candidates = cut_lineage(
        _extract_candidates(
            deduplicate_by_id(
                docs.select(document_id(), text_or_empty(), *ownership_cols)
            ),
            detectors,
        )
    )
    # Each step aggregates map-side before shuffling, so even a value in a third of all documents reduces to one row
    # per owner.
    value_counts = (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    verdict = (
        when(
            (n_owners >= thresholds.example_owners)
            | (n_owners > 1) & (n_repos >= thresholds.example_repositories),
            EXAMPLE,
        )
        .when(
            col("named_placeholder")
            | (col("entropy_bits") < thresholds.min_entropy_bits),
            PLACEHOLDER,
        )
        .when(n_owners == 1, LIVE)
        .otherwise(SHARED)
    )
    # Materializing both sides lets adaptive query execution split the skewed partition of a hot key.
    classified = candidates.join(cut_lineage(value_counts), "value_sha256").withColumn(
        "verdict", verdict
    )
    return classified.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    match_array = concat(
        *[_find_matches(col("text"), detector) for detector in detectors]
    )
    matches = docs.select(
        "doc_id",
        "repository",
        "owner",
        posexplode(match_array).alias("number", "match"),
    )
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.select("doc_id", "repository", "owner", "number", "match.*")
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .filter("long_enough")
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return a detector's matches in order, each with its end offset relative to the end of the previous match.

    Spark does not report match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def build_match_struct(part: Column) -> Column:
        value = part["value"]
        return struct(
            lit(detector.kind).alias("kind"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(value).alias("length"),
            F.length(part["whole"]).alias("match_length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            sha2(value, 256).alias("value_sha256"),
            _entropy_bits(value).alias("entropy_bits"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("named_placeholder"),
        )

    def build_match_array(values: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(values))
        parts = arrays_zip(
            gaps, regexp_extract_all(text, lit(detector.pattern), 0), values
        )
        named_parts = parts.cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return when(
            size(values) > 0, transform(named_parts, build_match_struct)
        ).otherwise(array())

    return let(
        regexp_extract_all(text, lit(detector.pattern), detector.group),
        build_match_array,
    )


def _entropy_bits(value: Column) -> Column:
    """Compute the total Shannon entropy of a string, in bits, from its own character frequencies."""
    length = F.length(value)
    counts = transform(
        array_distinct(split(value, "")),
        lambda char: length - F.length(replace(value, char)),
    )
    return aggregate(
        counts, lit(0.0), lambda acc, count: acc + count * log2(length / count)
    )
