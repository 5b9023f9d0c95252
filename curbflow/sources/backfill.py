"""Backfill a stored fare table with late-arriving fare lines from depots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbflow.operators.revenue import upsert_depot_fares
from curbflow.sources.lines import FARE_FORMAT
from curbflow.sources.versioned import VersionedTable
from curbflow.storage import cached


def merge_fare_lines(
    table: VersionedTable, lines_df: DataFrame, quarantine_path: str
) -> None:
    """Upsert valid lines into a table with one fare per ride, and write invalid lines to a new quarantine table.

    Readers see the previous version until the merge commits. The merge is idempotent: replayed lines change no fares.
    """
    with cached(FARE_FORMAT.parse(lines_df)) as parsed_df:
        FARE_FORMAT.rejected(parsed_df).write.parquet(quarantine_path)
        table.replace(
            upsert_depot_fares(table.read(), FARE_FORMAT.accepted(parsed_df)),
            table.latest().number + 1,
        )
