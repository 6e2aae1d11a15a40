"""DuckDB statements of what the reports return, used to check the Spark plans.

Each statement runs over the input tables registered as DuckDB views under their own names
(``view_records``, ``hourly_views``, ``videos`` ...). Reports whose result depends on a hash
(sketch cells), on batch boundaries or on a run's folders have no statement here; their tests
check laws and brute-force versions instead.
"""

from __future__ import annotations

from viewtally.plans import audience, counting, maintenance, ranking, views


def oracle_statements() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    return {
        "decode_view_records": views.DECODED_VIEWS_SQL,
        "filter_self_views": views.COUNTED_VIEWS_SQL,
        "undecodable_record_quarantine": views.UNDECODABLE_RECORDS_SQL,
        "duplicate_message_report": views.DUPLICATE_PAYLOADS_SQL,
        "late_records_per_partition": views.LATE_VIEWS_SQL,
        "self_view_report": views.SELF_VIEW_REPORT_SQL,
        "top_viewers": views.TOP_VIEWERS_SQL,
        "daily_video_audience": audience.DAILY_VIDEO_AUDIENCE_SQL,
        "trending_videos": audience.TRENDING_VIDEOS_SQL,
        "channel_report": audience.CHANNEL_REPORT_SQL,
        "hourly_counts_drift": audience.HOURLY_COUNTS_DRIFT_SQL,
        "hourly_view_counts": counting.HOURLY_VIEW_COUNTS_SQL,
        "minute_view_counts": counting.MINUTE_VIEW_COUNTS_SQL,
        "daily_view_counts": counting.DAILY_VIEW_COUNTS_SQL,
        "weekly_view_counts": counting.WEEKLY_VIEW_COUNTS_SQL,
        "sliding_hour_view_counts": counting.SLIDING_HOUR_VIEW_COUNTS_SQL,
        "sliding_day_view_counts": counting.SLIDING_DAY_VIEW_COUNTS_SQL,
        "total_view_counts": counting.TOTAL_VIEW_COUNTS_SQL,
        "daily_counts_from_hourly": counting.DAILY_COUNTS_FROM_HOURLY_SQL,
        "totals_vs_hourly_reconciliation": counting.TOTALS_VS_HOURLY_SQL,
        "window_keys": counting.WINDOW_KEYS_SQL,
        "hourly_top3_with_ties": ranking.HOURLY_TOP3_WITH_TIES_SQL,
        "top_videos_per_hour": ranking.TOP_VIDEOS_PER_HOUR_SQL,
        "daily_top3_from_hourly": ranking.DAILY_TOP3_FROM_HOURLY_SQL,
        "in_memory_top3_per_window": ranking.IN_MEMORY_TOP3_PER_WINDOW_SQL,
        "get_top_k_minute": ranking.GET_TOP_K_MINUTE_SQL,
        "get_top_k_hour": ranking.GET_TOP_K_HOUR_SQL,
        "get_top_k_day": ranking.GET_TOP_K_DAY_SQL,
        "get_top_k_week": ranking.GET_TOP_K_WEEK_SQL,
        "get_top_k_sliding_hour": ranking.GET_TOP_K_SLIDING_HOUR_SQL,
        "get_top_k_all_time": ranking.GET_TOP_K_ALL_TIME_SQL,
        "get_top_k_as_of": ranking.GET_TOP_K_AS_OF_SQL,
        "get_top_k_trailing_as_of": ranking.GET_TOP_K_TRAILING_AS_OF_SQL,
        "most_viewed_videos": ranking.MOST_VIEWED_VIDEOS_SQL,
        "least_viewed_videos": ranking.LEAST_VIEWED_VIDEOS_SQL,
        "busiest_hour_per_video": ranking.BUSIEST_HOUR_PER_VIDEO_SQL,
        "rebuild_video_totals": maintenance.REBUILD_VIDEO_TOTALS_SQL,
        "upsert_hourly_batches": maintenance.UPSERT_HOURLY_BATCHES_SQL,
        "upsert_count_deltas": maintenance.UPSERT_COUNT_DELTAS_SQL,
        "load_hourly_views": maintenance.LOAD_HOURLY_VIEWS_SQL,
        "export_hourly_views_by_date": maintenance.EXPORT_HOURLY_VIEWS_BY_DATE_SQL,
        "backfill_hourly_views": maintenance.BACKFILL_HOURLY_VIEWS_SQL,
        "import_hourly_counts_text": maintenance.IMPORT_HOURLY_COUNTS_TEXT_SQL,
        "compact_count_deltas": maintenance.COMPACT_COUNT_DELTAS_SQL,
        "build_leaderboards": maintenance.BUILD_LEADERBOARDS_SQL,
        "leaderboard_refresh": maintenance.LEADERBOARD_REFRESH_SQL,
    }
