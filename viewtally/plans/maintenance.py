"""Jobs that write the count tables: rebuilds, logged-batch merges, loads, exports, backfills.

Every write goes through ``ReplaceableTable``, so readers see the table before or after a job,
never halfway. Batch merges commit the ids of the batches they applied together with the data,
which makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.timefmt import HOUR_US, floor_period, utc_date
from viewtally.operators import counts, decode, upserts
from viewtally.operators.ranking import leaderboard_top_k
from viewtally.plans.counting import (
    HOURLY_VIEW_COUNTS_SQL, TOTAL_VIEW_COUNTS_SQL, hourly_view_counts,
)
from viewtally.plans.ranking import boards_from_hourly
from viewtally.schemas import HOURLY_KEY, WINDOW
from viewtally.session import run_dir
from viewtally.sources.counts_text import read_counts_text, write_counts_text
from viewtally.sources.delta_log import DeltaLog
from viewtally.sources.hourly_table import HOURLY_COLUMNS, merge_dated, merge_totals
from viewtally.sources.tables import ReplaceableTable, read_table, stage, table_path

# Reasons a stored hourly row is set aside, in the order they are checked.
NULL_VIDEO = "null_video"
MISALIGNED_WINDOW = "misaligned_window"
BAD_COUNT = "bad_count"


def _table_over(spark: SparkSession, job: str, source: str | None = None) -> ReplaceableTable:
    """A new replaceable table for ``job``; with ``source`` its first version is that data."""
    table = ReplaceableTable(spark, run_dir(spark, job))
    if source is not None:
        table.adopt(source)
    return table


# Totals ------------------------------------------------------------------------------------

def replace_totals(table: ReplaceableTable, records: DataFrame) -> DataFrame:
    """Recount all-time totals from the whole record log and replace the table as a whole."""
    totals = counts.total_counts(decode.counted_views(records, columns=("video_id",)))
    table.replace(totals)
    return table.read()


def rebuild_video_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the totals table from the record log; returns the table as written."""
    table = _table_over(spark, "rebuild_video_totals")
    return replace_totals(table, read_table(spark, tables_dir, "view_records"))


def _unapplied(table: ReplaceableTable, batches: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Rows of batches that the table doesn't include yet, and the ledger once it does."""
    applied = table.ledger()
    fresh = batches.join(applied.where(F.col("source") == source), "batch_id", "left_anti")
    return fresh, applied.unionByName(fresh.select(F.lit(source).alias("source"), "batch_id").distinct())


def apply_count_deltas(table: ReplaceableTable, deltas: DataFrame, source: str = "count_deltas") -> DataFrame:
    """Add logged per-batch view counts to the totals, each batch exactly once.

    Batches already in the table's ledger are skipped and replayed copies inside the log count
    once; the new totals and the grown ledger are committed together.
    """
    table = table.pinned()
    fresh, ledger = _unapplied(table, deltas.select("batch_id", "video_id", "views"), source)
    per_video = upserts.sum_per_key_once(fresh, "batch_id", "video_id", "views")
    return merge_totals(table, per_video, ledger)


def upsert_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals table after adding the whole count-delta log to it."""
    table = _table_over(spark, "upsert_count_deltas", table_path(tables_dir, "videos"))
    return apply_count_deltas(table, read_table(spark, tables_dir, "count_deltas"))


# Hourly counts -----------------------------------------------------------------------------

def merge_hourly(table: ReplaceableTable, changes: DataFrame, rebuild,
                 ledger: DataFrame | None = None) -> DataFrame:
    """Merge ``changes`` into an hourly table, rewriting only the UTC dates they touch."""
    return merge_dated(table, changes, rebuild, ledger=ledger)


def apply_hourly_batches(table: ReplaceableTable, batches: DataFrame, source: str = "hourly_batches") -> DataFrame:
    """Merge logged micro-batch outputs of the hourly aggregation, replacing counts.

    For each (start_time, end_time, video_id) key, null ids included, the count from the highest
    batch holding it replaces every stored row of that key. Batches in the ledger are skipped, so
    applying the log again changes nothing.
    """
    table = table.pinned()
    fresh, ledger = _unapplied(table, batches, source)
    latest = upserts.latest_per_key(fresh.distinct(), HOURLY_KEY, "batch_id", "view_count")
    return merge_hourly(table, latest, lambda old: upserts.upsert_replace(old, latest, HOURLY_KEY),
                        ledger)


def upsert_hourly_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table after merging the whole micro-batch log into it."""
    table = _table_over(spark, "upsert_hourly_batches", table_path(tables_dir, "hourly_views"))
    return apply_hourly_batches(table, read_table(spark, tables_dir, "hourly_batches"))


def check_hourly_rows(hourly: DataFrame) -> DataFrame:
    """Every stored hourly row with ``reason``: null when valid, else the first failing rule.

    Valid rows have a video id, a window starting on a whole UTC hour and lasting one hour, and
    a count of at least 1.
    """
    aligned = ((F.col("start_time") == floor_period(F.col("start_time"), "hour"))
               & (F.unix_micros("end_time") - F.unix_micros("start_time") == F.lit(HOUR_US)))
    reason = (F.when(F.col("video_id").isNull(), F.lit(NULL_VIDEO))
              .when(~aligned | F.col("end_time").isNull(), F.lit(MISALIGNED_WINDOW))
              .when(F.col("view_count").isNull() | (F.col("view_count") < 1), F.lit(BAD_COUNT)))
    return hourly.withColumn("reason", reason)


def load_hourly(hourly: DataFrame, quarantine: str) -> DataFrame:
    """Well-formed hourly rows, each distinct row once; the rest go to ``quarantine``."""
    checked = check_hourly_rows(hourly)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return checked.where(F.col("reason").isNull()).drop("reason").distinct()


def load_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table's valid rows; invalid ones are quarantined with a reason."""
    work = run_dir(spark, "load_hourly_views")
    return load_hourly(read_table(spark, tables_dir, "hourly_views"), f"{work}/quarantine")


def export_by_date(table: ReplaceableTable, hourly: DataFrame) -> DataFrame:
    """Replace ``table`` with ``hourly`` partitioned by the UTC date of start_time."""
    dated = hourly.withColumn("date", utc_date(F.col("start_time")))
    table.replace(dated, partition_by=("date",))
    return table.read().select(*hourly.columns, "date")


def export_hourly_views_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table exported to a date-partitioned folder and read back."""
    table = _table_over(spark, "export_hourly_views_by_date")
    return export_by_date(table, read_table(spark, tables_dir, "hourly_views"))


def backfill_windows(table: ReplaceableTable, recomputed: DataFrame) -> DataFrame:
    """Replace every stored row of each window ``recomputed`` holds; keep other windows."""
    windows = recomputed.select(*WINDOW).distinct()

    def rebuild(stored: DataFrame) -> DataFrame:
        kept = stored.join(windows, [stored[c].eqNullSafe(windows[c]) for c in WINDOW],
                           "left_anti")
        return kept.unionByName(recomputed.select(*HOURLY_COLUMNS))

    return merge_hourly(table, recomputed, rebuild)


def backfill_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount hourly views from the record log and replace the recounted windows."""
    table = _table_over(spark, "backfill_hourly_views", table_path(tables_dir, "hourly_views"))
    return backfill_windows(table, stage(hourly_view_counts(spark, tables_dir), "recounted_hours"))


# Leaderboards ------------------------------------------------------------------------------

def refresh_boards(table: ReplaceableTable, hourly: DataFrame) -> DataFrame:
    """Replace all boards at once with one board per stored window.

    A member appears once per board; should the table hold a (window, video) twice, the higher
    count is its score.
    """
    boards = boards_from_hourly(hourly).groupBy("board_key", "video_id").agg(
        F.max("score").alias("score"))
    table.replace(boards)
    return table.read()


def build_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hourly boards rebuilt from the hourly table, as a long table."""
    table = _table_over(spark, "build_leaderboards")
    return refresh_boards(table, read_table(spark, tables_dir, "hourly_views"))


def leaderboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the boards, then read each board's three best video ids in order."""
    table = _table_over(spark, "leaderboard_refresh")
    boards = refresh_boards(table, read_table(spark, tables_dir, "hourly_views"))
    return leaderboard_top_k(boards, 3)


def import_hourly_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly counts after a trip through CSV text, as another system hands them over."""
    path = f"{run_dir(spark, 'import_hourly_counts_text')}/csv"
    write_counts_text(read_table(spark, tables_dir, "hourly_views"), path)
    return read_counts_text(spark, path)


def compact_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged per-batch views, folded into one row per video, each batch once."""
    log = DeltaLog(spark, run_dir(spark, "compact_count_deltas"))
    log.append(read_table(spark, tables_dir, "count_deltas"))
    log.compact()
    return log.read()


# DuckDB statements of the same results, over the tables registered as views. ---------------

REBUILD_VIDEO_TOTALS_SQL = TOTAL_VIEW_COUNTS_SQL

UPSERT_HOURLY_BATCHES_SQL = """
WITH log AS (SELECT DISTINCT * FROM hourly_batches),
latest AS (
  SELECT start_time, end_time, video_id, arg_max(view_count, batch_id) AS view_count
  FROM log GROUP BY start_time, end_time, video_id
)
SELECT h.start_time, h.end_time, h.video_id, h.view_count FROM hourly_views h
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.start_time = h.start_time
                  AND l.end_time = h.end_time AND l.video_id IS NOT DISTINCT FROM h.video_id)
UNION ALL
SELECT start_time, end_time, video_id, view_count FROM latest"""

UPSERT_COUNT_DELTAS_SQL = """
WITH d AS (
  SELECT video_id, sum(views)::BIGINT AS views
  FROM (SELECT DISTINCT batch_id, video_id, views FROM count_deltas) GROUP BY video_id
)
SELECT coalesce(v.video_id, d.video_id) AS video_id,
       CASE WHEN v.video_id IS NULL THEN d.views ELSE v.views_count + coalesce(d.views, 0) END
         AS views_count
FROM videos v FULL OUTER JOIN d ON v.video_id = d.video_id"""

LOAD_HOURLY_VIEWS_SQL = """
SELECT DISTINCT start_time, end_time, video_id, view_count FROM hourly_views
WHERE video_id IS NOT NULL AND epoch_us(start_time) % 3600000000 = 0
  AND epoch_us(end_time) - epoch_us(start_time) = 3600000000 AND view_count >= 1"""

EXPORT_HOURLY_VIEWS_BY_DATE_SQL = """
SELECT start_time, end_time, video_id, view_count,
       CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date
FROM hourly_views"""

BACKFILL_HOURLY_VIEWS_SQL = f"""WITH recomputed AS ({HOURLY_VIEW_COUNTS_SQL})
SELECT h.start_time, h.end_time, h.video_id, h.view_count FROM hourly_views h
WHERE NOT EXISTS (SELECT 1 FROM recomputed r
                  WHERE r.start_time = h.start_time AND r.end_time = h.end_time)
UNION ALL
SELECT start_time, end_time, video_id, view_count FROM recomputed"""

BUILD_LEADERBOARDS_SQL = """
SELECT 'hourly::' || strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') || '::' ||
         strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS board_key,
       video_id, max(view_count) AS score
FROM hourly_views WHERE video_id IS NOT NULL GROUP BY ALL"""

LEADERBOARD_REFRESH_SQL = f"""WITH boards AS ({BUILD_LEADERBOARDS_SQL})
SELECT board_key, row_number() OVER (PARTITION BY board_key
                                     ORDER BY score DESC, video_id DESC)::INTEGER AS position,
       video_id
FROM boards QUALIFY position <= 3"""

IMPORT_HOURLY_COUNTS_TEXT_SQL = "SELECT start_time, end_time, video_id, view_count FROM hourly_views"

COMPACT_COUNT_DELTAS_SQL = """
SELECT video_id, CAST(sum(views) AS BIGINT) AS views, max(batch_id) AS last_batch_id
FROM (SELECT DISTINCT batch_id, video_id, views FROM count_deltas) GROUP BY video_id"""
