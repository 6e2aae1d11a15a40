"""Remove boilerplate lines: the same line on many different sites.

Every line hash gets a HyperLogLog sketch of the sites it appears on; sketches merge in the
shuffle, so no task sees all copies of a frequent line. Only lines whose estimate is near the
threshold get an exact count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.staging import staged

MIN_SITES = 10
SKETCH_BITS = 10
NEAR = 0.15


def site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """(doc_id, text_hash, place, line, site) of every line with a word; ``line`` is a 64-bit hash."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(site).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line_text"))
    return (lines.where(F.col("line_text").rlike(r"[^\x20\x09-\x0D]"))
            .select("doc_id", "text_hash", "place", F.xxhash64("line_text").alias("line"), "site"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites, with their first place.

    ``lines`` as from ``site_lines``. Returns line, first_doc, first_place. A null site counts as
    one more site.
    """
    site = F.xxhash64("site")
    spread = staged(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_BITS))).alias("sites"),
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "place")).alias("first")).where(F.col("copies") >= min_sites)
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line", "left_semi").select("line", site.alias("site")).distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    return (spread.join(sure.unionByName(exact), "line", "left_semi")
            .select("line", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place")))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without repeats of lines that ``min_sites`` or more sites share.

    The first copy of such a line (smallest doc_id, then place) stays, so nothing is lost from the
    corpus. Returns all columns of ``docs`` plus n_removed_lines; a text that only had such lines
    becomes empty. Null, empty and unshared texts come back as they are. Equal rows are treated
    alike. Columns of ``docs`` may have any names but n_removed_lines.
    """
    lines = site_lines(docs, site)
    spread = staged(widespread_lines(lines, min_sites), "boilerplate-lines")
    removed = (lines.join(spread, "line")
               .where(~(F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("place") == F.col("first_place"))))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, i: ~F.array_contains("r.places", i)), "\n")
    hit = F.col("r.places").isNotNull()
    joined = docs.alias("d").join(
        removed.alias("r"), F.expr("d.doc_id <=> r.doc_id AND xxhash64(d.text) = r.text_hash"), "left")
    return joined.select(
        *(F.when(hit, kept).otherwise(F.col("d.text")).alias("text") if c == "text" else F.col(f"d.`{c}`")
          for c in docs.columns),
        F.coalesce(F.size("r.places"), F.lit(0)).alias("n_removed_lines"))
