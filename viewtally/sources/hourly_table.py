"""Count tables stored in parts so that merges rewrite only the parts they touch.

The hourly table is stored by UTC date of its window; the all-time totals by a hash bucket of
the video id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.timefmt import utc_date
from viewtally.operators.upserts import upsert_add
from viewtally.schemas import HOURLY_VIEWS, VIDEOS
from viewtally.sources.tables import ReplaceableTable, rewrite_touched

HOURLY_COLUMNS = ("start_time", "end_time", "video_id", "view_count")


def window_date(start: str = "start_time"):
    """Partition value of a row: the UTC date of its window start, as yyyy-MM-dd."""
    return F.date_format(utc_date(F.col(start)), "yyyy-MM-dd")


def merge_dated(table: ReplaceableTable, changes: DataFrame, rebuild,
                columns: tuple[str, ...] = HOURLY_COLUMNS, schema: str = HOURLY_VIEWS,
                ledger: DataFrame | None = None) -> DataFrame:
    """Merge ``changes`` (rows with a start_time) into a table stored by UTC date.

    Only the dates the changes touch are read and rewritten; ``rebuild`` maps their current rows
    to their new rows. The optional ledger is committed with them.
    """
    merged = rewrite_touched(table, changes, "date", window_date(), rebuild, columns, schema,
                             ledger)
    return merged.select(*columns)


# Hash buckets of the totals table; a merge rewrites the buckets its videos fall in.
TOTAL_BUCKETS = 64
TOTAL_COLUMNS = ("video_id", "views_count")


def video_bucket(column: str = "video_id"):
    """Partition value of a totals row: a fixed hash bucket of its video id."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(TOTAL_BUCKETS)).cast("string")


def merge_totals(table: ReplaceableTable, deltas: DataFrame,
                 ledger: DataFrame | None = None) -> DataFrame:
    """Add per-video ``deltas`` (video_id, views) to the totals, rewriting touched buckets only."""
    def rebuild(old: DataFrame) -> DataFrame:
        return upsert_add(old, deltas, "video_id", "views_count", "views")

    merged = rewrite_touched(table, deltas, "bucket", video_bucket(), rebuild, TOTAL_COLUMNS,
                             VIDEOS, ledger)
    return merged.select(*TOTAL_COLUMNS)
