"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """
    count row label score size tokens prefix anchor block word bucket seed id position kind start end owner
    repository rate copies domain shard slot tie range serial matches n_words margin height origin
""".split()
BLANK_TEXTS = [None, "", " \t\n"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles(text, length):
    words = spaced_words(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def generate_words(seed, length, vocabulary=5000, stem="w"):
    rng = random.Random(seed)
    return [f"{stem}{int(vocabulary ** rng.random())}" for _ in range(length)]


def replace_words(words, positions):
    return [
        f"other{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' column names."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )
