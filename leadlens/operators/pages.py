"""Extract records from stored search pages of a live-streaming site. Pages are parsed without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from leadlens.functions.web import link_account_id
from leadlens.runtime import make_arrow_udf

# Matches a room ID in percent-encoded JSON.
ROOM_ID_PATTERN = "room_id%22%3A%22([0-9]+)%22"
CARD_FIELDS = ("account_name", "account_id", "home_url", "viewers")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(("script", "style"))
_RAW_CARDS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "viewers": pa.string(), "href": pa.string()})
)


@dataclass(frozen=True)
class CardLayout:
    """CSS class names that identify a card and its fields, and the base URL for its relative links."""

    card: str = "live-card-wrapper"
    name: str = "nickname"
    viewers: str = "online-count"
    site: str = "https://live.example"


@dataclass
class _Card:
    texts: dict[str, list[str]] = field(default_factory=dict)
    href: str | None = None


class _CardScanner(HTMLParser):
    """Collects cards in document order. Unclosed elements are closed with their parent or at the end of the page."""

    def __init__(self, layout: CardLayout):
        super().__init__()
        self.cards: list[_Card] = []
        self._layout = layout
        self._open_cards: list[_Card] = []
        self._open_texts: list[list[str]] = []
        # Stack of open elements: the tag, and the number of cards and text buffers open before it.
        self._elements: list[tuple[str, int, int]] = []
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._elements.append((tag, len(self._open_cards), len(self._open_texts)))
        self._open_tags[tag] += 1
        attributes = dict(attrs)
        css_classes = (attributes.get("class") or "").split()
        for card in self._open_cards:
            if tag == "a" and card.href is None:
                card.href = attributes.get("href") or ""
            for field_name, css_class in (
                ("name", self._layout.name),
                ("viewers", self._layout.viewers),
            ):
                if css_class in css_classes and field_name not in card.texts:
                    self._open_texts.append(card.texts.setdefault(field_name, []))
        if self._layout.card in css_classes:
            self.cards.append(_Card())
            self._open_cards.append(self.cards[-1])
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, card_depth, text_depth = self._elements.pop()
            self._open_tags[closed_tag] -= 1
            del self._open_cards[card_depth:], self._open_texts[text_depth:]

    def handle_data(self, data: str) -> None:
        if self._open_texts and self._elements[-1][0] not in _CODE_TAGS:
            for text_buffer in self._open_texts:
                text_buffer.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush trailing text, but skip a truncated tag or comment, which would otherwise be parsed as text."""
        if not self.rawdata.startswith("<"):
            super().close()


def _scan_cards(html: str | None, layout: CardLayout) -> list[dict]:
    scanner = _CardScanner(layout)
    scanner.feed(html or "")
    scanner.close()
    return [
        {
            "href": card.href,
            **{
                field_name: "".join(chunks).strip()
                for field_name, chunks in card.texts.items()
            },
        }
        for card in scanner.cards
    ]


def extract_ids(
    pages_df: DataFrame, key: str, output_col: str, pattern: str = ROOM_ID_PATTERN
) -> DataFrame:
    """Return one row per match in the raw ``html`` with its first capture group, numbered per page by ``match_no``."""
    matches_df = pages_df.select(
        key, posexplode(regexp_extract_all("html", lit(pattern), 1))
    )
    return matches_df.select(
        key, (col("pos") + 1).alias("match_no"), col("col").alias(output_col)
    )


def extract_cards(
    pages_df: DataFrame, id_cols: Sequence[str], layout: CardLayout = CardLayout()
) -> DataFrame:
    """Return one row per card, numbered per page by ``card_no``. ``reason`` is null unless the card is rejected."""

    def parse_pages(html: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_cards(page.as_py(), layout) for page in html], _RAW_CARDS_TYPE
        )

    parsed_cards = make_arrow_udf(
        parse_pages, "array<struct<name: string, viewers: string, href: string>>"
    )("html")
    cards_df = pages_df.select(*id_cols, parsed_cards.alias("cards")).select(
        *id_cols, posexplode("cards").alias("pos", "card")
    )
    href = col("card.href")
    rejection_reason = (
        when(isnull("card.name"), "no account name")
        .when(isnull("card.viewers"), "no viewer count")
        .when(href.isNull(), "no link")
        .when(~href.contains("/"), "link without a path")
    )
    return cards_df.select(
        *id_cols,
        (col("pos") + 1).alias("card_no"),
        col("card.name").alias("account_name"),
        link_account_id(href).alias("account_id"),
        concat(lit(layout.site), href).alias("home_url"),
        "card.viewers",
        rejection_reason.alias("reason"),
    )


def filter_accepted_cards(cards_df: DataFrame) -> DataFrame:
    """Keep the cards from :func:`extract_cards` that have all required fields."""
    return cards_df.filter(col("reason").isNull()).drop("reason")


def rejected_cards(cards_df: DataFrame) -> DataFrame:
    """Return the position and ``reason`` of each card rejected by :func:`extract_cards`."""
    return cards_df.filter(col("reason").isNotNull()).drop(*CARD_FIELDS)
