"""Jobs that extract rooms and accounts from stored search pages of a live-streaming site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import pages
from leadlens.runtime import cut_lineage, new_run_folder, repartition_if_small
from leadlens.sources.csv_files import write_csv
from leadlens.sources.tables import read_table, write_table


def extract_room_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract room ids from the pages' percent-encoded script text. Ids remain strings because some exceed 64 bits."""
    return pages.extract_ids(
        read_table(spark, data_dir, "live_pages"), "page_id", "room_id"
    )


def export_live_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each card's account name, id, home page and viewer count as CSV.

    Cards missing any of these fields are written to ``quarantine`` with their page id and the rejection reason.
    """
    output_dir = output_dir or new_run_folder(spark)
    cards = cut_lineage(
        pages.extract_cards(
            repartition_if_small(read_table(spark, data_dir, "live_pages"), "page_id"),
            ["page_id"],
        )
    )
    write_table(pages.rejected_cards(cards), f"{output_dir}/quarantine/rejected_cards")
    write_csv(pages.filter_accepted_cards(cards), f"{output_dir}/live_rooms")
    return pages.filter_accepted_cards(cards)
