"""Reports over the view-record log: decoding, quarantine, duplicates, lateness, self-views.

Each function takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.idnorm import canonical_id
from viewtally.operators import audit, decode, filters, ranking
from viewtally.sources.tables import read_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_records")


def decode_view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One view per distinct message that decodes, with exact ids and UTC event time."""
    return decode.decode_view_records(records(spark, tables_dir))


def filter_self_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded views minus self-views: the counted views every count uses."""
    return decode.counted_views(records(spark, tables_dir))


def undecodable_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message that does not decode, with its bytes and the first failing rule."""
    return decode.undecodable_records(records(spark, tables_dir))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads stored more than once, as retried publishes and as copies in the dump."""
    return audit.duplicate_payloads(records(spark, tables_dir))


def late_records_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views that arrived more than an hour behind newer views of their log partition."""
    return audit.late_views(decode.decode_view_records(records(spark, tables_dir)))


def self_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-views the filter drops, per owner: how many and of how many videos."""
    return filters.self_view_report(decode.decode_view_records(records(spark, tables_dir)))


def top_viewers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` viewers with the most counted views, with how many videos they watched.

    A single viewer with a large share of all views (a bot, a looping player) inflates counts;
    this shows who they are. Ordered by views descending, then user id.
    """
    views = decode.counted_views(records(spark, tables_dir), columns=("user_id", "video_id"))
    per_viewer = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"),
                                              F.countDistinct("video_id").alias("videos"))
    ranked = ranking.top_k(per_viewer, n, [F.col("views").desc(), F.col("user_id").asc()])
    return ranked.select("position", "user_id", "views", "videos")


def video_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids that differ only by case, padding, invisible characters or Unicode form.

    Ids are gathered from the counted views, the totals table and the hourly table; each distinct
    id gets a canonical form, and every canonical form with more than one spelling is reported
    one row per spelling: canonical, video_id, views (counted views), stored_total (its total in
    videos, null when absent) and hourly_sum (summed stored hourly counts, 0 when none).
    """
    counted = decode.counted_views(records(spark, tables_dir), columns=("video_id",))
    views = counted.groupBy("video_id").agg(F.count(F.lit(1)).alias("views"))
    totals = read_table(spark, tables_dir, "videos").select(
        "video_id", F.col("views_count").alias("stored_total"))
    hourly = (read_table(spark, tables_dir, "hourly_views").where(F.col("video_id").isNotNull())
              .groupBy("video_id").agg(F.sum("view_count").alias("hourly_sum")))
    ids = views.join(totals, "video_id", "full_outer").join(hourly, "video_id", "full_outer")
    named = ids.withColumn("canonical", canonical_id(F.col("video_id")))
    spellings = named.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
    twins = named.join(spellings.where(F.col("_spellings") > 1), "canonical")
    return twins.select("canonical", "video_id",
                        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                        "stored_total",
                        F.coalesce("hourly_sum", F.lit(0)).cast("long").alias("hourly_sum"))


# DuckDB statements of the same results, over the tables registered as views. ---------------

# The decode rules in SQL: one row per distinct message with its first failing rule, then the
# decoded views and the counted (non-self) views.
RECORD_CTES = r"""
messages AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM view_records GROUP BY topic, "partition", "offset"
),
payloads AS (
  SELECT *, try(decode(value)) AS t,
         regexp_replace(try(decode(value)), '"(?:[^"\\]|\\.)*"', '""', 'g') AS shape
  FROM messages
),
classified AS (
  SELECT *,
    CASE
      WHEN t IS NULL OR NOT json_valid(t)
           OR regexp_matches(shape, 'NaN|Infinity|,[ \t\n\r]*[]}]') THEN 'not_json'
      WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
      WHEN len(json_keys(t)) <> len(list_distinct(json_keys(t))) THEN 'duplicate_key'
      WHEN coalesce(json_type(t, '$.user_id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(t, '$.video_id'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(t, '$.owner_id'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_type'
      WHEN coalesce(json_type(t, '$.timestamp'), 'NULL') <> 'NULL'
        AND NOT coalesce(json_type(t, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t, '$.timestamp'),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})')
          AND try_cast(upper(json_extract_string(t, '$.timestamp')) AS TIMESTAMPTZ) IS NOT NULL,
          false) THEN 'bad_timestamp'
    END AS reason
  FROM payloads
),
decoded AS (
  SELECT "partition", "offset", key, value,
         coalesce(json_extract_string(t, '$.user_id'), '') AS user_id,
         coalesce(json_extract_string(t, '$.video_id'), '') AS video_id,
         coalesce(json_extract_string(t, '$.owner_id'), '') AS owner_id,
         try_cast(upper(json_extract_string(t, '$.timestamp')) AS TIMESTAMPTZ) AS event_time
  FROM classified WHERE reason IS NULL
),
counted AS (SELECT * FROM decoded WHERE user_id <> owner_id)
"""

DECODED_VIEWS_SQL = f"""WITH {RECORD_CTES}
SELECT "partition", "offset", user_id, video_id, owner_id, event_time FROM decoded"""

COUNTED_VIEWS_SQL = f"""WITH {RECORD_CTES}
SELECT "partition", "offset", user_id, video_id, owner_id, event_time FROM counted"""

UNDECODABLE_RECORDS_SQL = f"""WITH {RECORD_CTES}
SELECT "partition", "offset", key, value, reason FROM classified WHERE reason IS NOT NULL"""

DUPLICATE_PAYLOADS_SQL = """
WITH per_message AS (
  SELECT key, value, topic, "partition", "offset", count(*) AS n
  FROM view_records GROUP BY key, value, topic, "partition", "offset"
)
SELECT key, value, count(*) AS messages, sum(n)::BIGINT AS copies
FROM per_message GROUP BY key, value HAVING sum(n) > 1"""

LATE_VIEWS_SQL = f"""WITH {RECORD_CTES},
scanned AS (
  SELECT "partition", "offset", video_id, event_time,
         max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM decoded WHERE event_time IS NOT NULL
)
SELECT "partition", "offset", video_id, event_time,
       epoch_us(ahead) - epoch_us(event_time) AS lag_us
FROM scanned WHERE epoch_us(ahead) - epoch_us(event_time) > 3600000000"""

SELF_VIEW_REPORT_SQL = f"""WITH {RECORD_CTES}
SELECT owner_id, count(*) AS self_views, count(DISTINCT video_id) AS videos
FROM decoded WHERE user_id = owner_id GROUP BY owner_id"""

TOP_VIEWERS_SQL = f"""WITH {RECORD_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS position, user_id,
       count(*) AS views, count(DISTINCT video_id) AS videos
FROM counted GROUP BY user_id QUALIFY position <= 10"""
