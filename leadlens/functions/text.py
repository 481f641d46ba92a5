"""Tokenizers. Each model family tokenizes differently, and saved models depend on the exact behaviour."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    rtrim,
    split,
    translate,
    when,
)


def text_or_empty(value: Column) -> Column:
    """Cast the value to a string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def is_single_token(value: Column) -> Column:
    """Check that the value is non-empty and has no spaces, so it cannot misalign a space-separated sequence."""
    return (value != "") & ~value.contains(" ")


def split_on_spaces(text: Column) -> Column:
    """Split on literal spaces and drop empty tokens, without normalizing. Null yields an empty array."""
    return array_remove(split(text_or_empty(text), " "), "")


def sequence_tokens(text: Column) -> Column:
    """Tokenize for the neural models: lowercase, split on literal spaces and drop empty tokens."""
    return split_on_spaces(lower(text))


def hashing_tokens(text: Column) -> Column:
    """Tokenize for the tree models: lowercase and split on every ASCII whitespace character.

    Leading and interior empty tokens are kept; trailing ones are dropped. Null or empty input yields a single empty
    token, which gives "no activity" its own hash bucket.
    """
    trimmed = rtrim(text, lit(string.whitespace))
    return (
        when(text.isNull() | (text == ""), array(lit("")))
        .when(trimmed == "", array().cast("array<string>"))
        .otherwise(split(lower(trimmed), r"\s"))
    )


def word_tokens(text: Column) -> Column:
    """Tokenize free text: lowercase ASCII letters, remove ASCII punctuation and split on ASCII whitespace."""
    normalized = translate(
        text_or_empty(text),
        string.ascii_uppercase + string.whitespace + string.punctuation,
        string.ascii_lowercase + " " * len(string.whitespace),
    )
    return split_on_spaces(normalized)
