"""Every named report and job, by name; each is a function of (spark, tables folder)."""

from __future__ import annotations

from viewtally.plans import audience, counting, maintenance, ranking, requests, sketches, streams, views

REPORTS = {
    "decode_view_records": views.decode_view_records,
    "filter_self_views": views.filter_self_views,
    "undecodable_record_quarantine": views.undecodable_record_quarantine,
    "duplicate_message_report": views.duplicate_message_report,
    "late_records_per_partition": views.late_records_per_partition,
    "self_view_report": views.self_view_report,
    "top_viewers": views.top_viewers,
    "video_id_variants": views.video_id_variants,
    "daily_video_audience": audience.daily_video_audience,
    "trending_videos": audience.trending_videos,
    "channel_report": audience.channel_report,
    "request_retry_report": audience.request_retry_report,
    "hourly_counts_drift": audience.hourly_counts_drift,
    "hourly_view_counts": counting.hourly_view_counts,
    "total_view_counts": counting.total_view_counts,
    "minute_view_counts": counting.minute_view_counts,
    "daily_view_counts": counting.daily_view_counts,
    "weekly_view_counts": counting.weekly_view_counts,
    "sliding_hour_view_counts": counting.sliding_hour_view_counts,
    "sliding_day_view_counts": counting.sliding_day_view_counts,
    "daily_counts_from_hourly": counting.daily_counts_from_hourly,
    "totals_vs_hourly_reconciliation": counting.totals_vs_hourly_reconciliation,
    "window_keys": counting.window_keys,
    "validate_view_requests": requests.validate_view_requests,
    "stamp_ingest_time": requests.stamp_ingest_time,
    "encode_views": requests.encode_views,
    "rejected_request_summary": requests.rejected_request_summary,
    "ingest_view_requests": requests.ingest_view_requests,
    "hourly_top3_with_ties": ranking.hourly_top3_with_ties,
    "in_memory_top3_per_window": ranking.in_memory_top3_per_window,
    "top_videos_per_hour": ranking.top_videos_per_hour,
    "most_viewed_videos": ranking.most_viewed_videos,
    "least_viewed_videos": ranking.least_viewed_videos,
    "busiest_hour_per_video": ranking.busiest_hour_per_video,
    "get_top_k_minute": ranking.get_top_k_minute,
    "get_top_k_hour": ranking.get_top_k_hour,
    "get_top_k_day": ranking.get_top_k_day,
    "get_top_k_week": ranking.get_top_k_week,
    "get_top_k_all_time": ranking.get_top_k_all_time,
    "get_top_k_sliding_hour": ranking.get_top_k_sliding_hour,
    "get_top_k_as_of": ranking.get_top_k_as_of,
    "get_top_k_trailing_as_of": ranking.get_top_k_trailing_as_of,
    "daily_top3_from_hourly": ranking.daily_top3_from_hourly,
    "cms_build": sketches.cms_build,
    "cms_build_weighted": sketches.cms_build_weighted,
    "cms_estimate": sketches.cms_estimate,
    "cms_merge": sketches.cms_merge,
    "heavy_hitters_weighted": sketches.heavy_hitters_weighted,
    "hourly_heavy_hitters": sketches.hourly_heavy_hitters,
    "cms_overcount_audit": sketches.cms_overcount_audit,
    "sketch_heavy_hitters_demo": sketches.sketch_heavy_hitters_demo,
    "rebuild_video_totals": maintenance.rebuild_video_totals,
    "upsert_hourly_batches": maintenance.upsert_hourly_batches,
    "upsert_count_deltas": maintenance.upsert_count_deltas,
    "load_hourly_views": maintenance.load_hourly_views,
    "export_hourly_views_by_date": maintenance.export_hourly_views_by_date,
    "build_leaderboards": maintenance.build_leaderboards,
    "leaderboard_refresh": maintenance.leaderboard_refresh,
    "backfill_hourly_views": maintenance.backfill_hourly_views,
    "import_hourly_counts_text": maintenance.import_hourly_counts_text,
    "compact_count_deltas": maintenance.compact_count_deltas,
    "self_view_filter_stream": streams.self_view_filter_stream,
    "land_decoded_views": streams.land_decoded_views,
    "hourly_view_aggregation_stream": streams.hourly_view_aggregation_stream,
    "all_time_view_counter_stream": streams.all_time_view_counter_stream,
    "stream_hourly_change_log": streams.stream_hourly_change_log,
    "stream_daily_view_counts": streams.stream_daily_view_counts,
    "stream_top_k_live": streams.stream_top_k_live,
    "stream_top_k_all_time": streams.stream_top_k_all_time,
    "stream_top_k_approximate": streams.stream_top_k_approximate,
    "late_view_drops": streams.late_view_drops,
    "hourly_stream_account": streams.hourly_stream_account,
    "hourly_heavy_hitters_stream": streams.hourly_heavy_hitters_stream,
    "requests_to_top_videos": streams.requests_to_top_videos,
}
