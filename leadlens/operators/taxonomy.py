"""Site taxonomy: build classification prompts and extract taxonomy terms from free-text replies."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, concat, lit, regexp_extract_all

from leadlens.functions.text import text_or_empty
from leadlens.functions.web import SEPARATOR

# Every prompt lists all terms, so a larger taxonomy would not fit.
MAX_TERMS = 10_000


@dataclass(frozen=True)
class Taxonomy:
    """Non-empty taxonomy terms in source order, including duplicates."""

    terms: tuple[str, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Taxonomy:
        """Build a taxonomy from ``(line_no, feature)`` rows."""
        rows = (
            df.filter(col("feature") != "")
            .orderBy("line_no")
            .select("feature")
            .take(MAX_TERMS + 1)
        )
        if len(rows) > MAX_TERMS:
            raise ValueError(
                f"a taxonomy of more than {MAX_TERMS} terms does not fit into a prompt"
            )
        return cls(tuple(row.feature for row in rows))

    @property
    def listing(self) -> str:
        """All terms as a single delimited string."""
        return SEPARATOR.join(self.terms)

    @property
    def instructions(self) -> str:
        """The prompt prefix shared by all sites."""
        return (
            "Put a web site into the classes that fit it, and answer with their names only.\n"
            f"Classes, separated by pipes: {self.listing}\n"
            "The site's domain and name: "
        )

    def prompt(self, content: Column) -> Column:
        """Build the classification prompt for a site. Returns null if ``content`` is null."""
        return concat(lit(self.instructions), content)

    def matches(self, text: Column) -> Column:
        """Extract non-overlapping terms from left to right. At the same position, earlier terms take precedence."""
        pattern = "|".join(map(re.escape, dict.fromkeys(self.terms))) or "(?!)"
        return regexp_extract_all(text_or_empty(text), lit(pattern), 0)

    def tags(self, text: Column) -> Column:
        """Extract the distinct terms in ``text``."""
        return array_distinct(self.matches(text))
