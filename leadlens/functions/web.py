"""Column expressions for hosts, site keys, links and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    sort_array,
    split,
    substring_index,
    try_element_at,
)

SEPARATOR = "|"


def build_site_key(domain: Column, name: Column) -> Column:
    """Build the ``domain|name`` key used to classify a site. Return null if either part is null."""
    return concat(domain, lit(SEPARATOR), name)


def extract_site_domain(site_key: Column) -> Column:
    """Extract the lowercased domain from a site key."""
    return lower(substring_index(site_key, SEPARATOR, 1))


def main_domain(host: Column) -> Column:
    """Return the last two labels of the lowercased hostname, or the whole hostname if it has fewer."""
    return substring_index(lower(host), ".", -2)


def link_account_id(href: Column) -> Column:
    """Extract the second-to-last segment of a link, e.g. ``42`` from ``/user/42/``, or null if it has no slash."""
    return try_element_at(split(href, "/"), lit(-2))


def canonical_tags(tags: Column) -> Column:
    """Deduplicate the tags, sort them by code point and join them into a pipe-delimited string."""
    return array_join(sort_array(array_distinct(tags)), SEPARATOR)
