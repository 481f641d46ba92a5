"""Generate test copies of the tables with synthetic edge-case values injected.

Key columns are unchanged, and log rows that share an ID remain exact duplicates.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Tables to copy, mapped to their non-nullable columns other than the first (key) column.
REQUIRED_COLUMNS = {
    "user_features": (),
    "scoring_users": ("snapshot_at",),
    "packed_samples": (),
    "host_visits": (),
    "outreach_log": ("received_at",),
    "web_domains": (),
    "domain_replies": ("content", "replied_at"),
    "live_pages": ("fetched_at", "url"),
    "sentence_lines": ("raw_line",),
    "lexicon": ("freq",),
    "pictures": ("height", "width", "channels"),
    "documents": (),
}
TEXTS = [
    *(
        "",
        " ",
        "\t",
        "a  b ",
        " A\tb\n",
        "x\r\ny",
        "\N{IDEOGRAPHIC SPACE}",
        "ÉTÉ \N{GRINNING FACE}",
        "007",
        "NaN",
    ),
    *(
        "null",
        'say "hi", ok',
        "a|b|",
        "|",
        ".",
        "a.b.",
        "%s {0} $1 \\",
        "=1+1",
        "<a&b>",
        "_x0041_",
        "\x01",
        "#",
    ),
    *("[]", "[[1e999 -.5 +2. 0x1f 1_0]]", "[1 0 0]\n", "[2 0 0]"),
]
EDGE_CASE_VALUES = {
    pa.string(): TEXTS,
    pa.float64(): [
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        0.5,
        100 / 199,
        -3.5,
        1e12,
        1e-300,
    ],
    pa.int32(): [
        0,
        -1,
        2,
        28,
        2**31 - 1,
        -(2**31),
        20250229,
        20240229,
        2025063,
        15821010,
        99991231,
    ],
    pa.int64(): [0, -7, 1, 2**62],
    pa.binary(): [b"", b"\xff" * 784, b"\x00\x01\x02"],
    pa.timestamp("us"): [
        datetime(2025, 6, 30, 23, 59, 59, 999999),
        datetime(2025, 7, 1),
        datetime(2025, 6, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 7, 16),
    ],
}


def write_edge_case_tables(
    source_dir: str, output_dir: Path, fraction: float = 0.1, seed: int = 1
) -> str:
    """Copy the tables with about ``fraction`` of the cells replaced by edge cases, and return the output directory."""
    for name, required in REQUIRED_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        key_field, *value_fields = table.schema
        rows = table.to_pylist()
        for row in rows:
            rng = random.Random(f"{seed} {name} {row[key_field.name]}")
            for field in value_fields:
                if rng.random() < fraction:
                    row[field.name] = rng.choice(
                        EDGE_CASE_VALUES[field.type]
                        + [None] * (field.name not in required)
                    )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{source_dir}/taxonomy_terms.parquet"),
        output_dir / "taxonomy_terms.parquet",
    )
    return str(output_dir)


def write_null_filled_tables(source_dir: str, output_dir: Path, rows: int) -> str:
    """Copy each table's first ``rows`` rows with all nullable columns set to null, and return the output directory."""
    for name, required in {**REQUIRED_COLUMNS, "taxonomy_terms": ("feature",)}.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet").slice(0, rows)
        records = table.select([table.column_names[0], *required]).to_pylist()
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
