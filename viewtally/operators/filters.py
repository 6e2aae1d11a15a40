"""The self-view filter and its side report.

A self-view is a view whose viewer owns the video. Ids compare exactly (case, white space and
Unicode form all count) and a missing id is the empty string, so a view with neither id is a
self-view while a view with only one of them is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _viewer_is_owner(user: str = "user_id", owner: str = "owner_id"):
    return F.coalesce(F.col(user), F.lit("")) == F.coalesce(F.col(owner), F.lit(""))


def filter_self_views(views: DataFrame, user: str = "user_id", owner: str = "owner_id") -> DataFrame:
    """Drop self-views and pass every other row through unchanged."""
    return views.where(~_viewer_is_owner(user, owner))


def self_views(views: DataFrame, user: str = "user_id", owner: str = "owner_id") -> DataFrame:
    """Only the self-views: the rows the filter drops."""
    return views.where(_viewer_is_owner(user, owner))


def self_view_report(views: DataFrame) -> DataFrame:
    """Per owner with at least one self-view: owner_id, self_views, videos (distinct video ids)."""
    return (self_views(views)
            .groupBy("owner_id")
            .agg(F.count(F.lit(1)).alias("self_views"),
                 F.countDistinct("video_id").alias("videos")))
