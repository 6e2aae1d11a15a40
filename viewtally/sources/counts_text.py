r"""Hourly counts as CSV text, for handing them to and from other systems without losing anything.

UTF-8 with a header, every value in quotes, times in UTC with microseconds. In an id a backslash, line feed
and carriage return are written as ``\\``, ``\n`` and ``\r``, so a row is always one line and large files
can be read in parts. A missing id is ``\N``, which no id can look like, and an empty one is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.timefmt import event_time_text
from viewtally.operators.counts import COUNT_COLUMNS, typed_counts

MISSING = "\\N"
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": MISSING, "emptyValue": "",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def _escaped(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    """Undo ``_escaped``: between pairs of backslashes, a backslash belongs to the letter behind it."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write (start_time, end_time, video_id, view_count) as CSV text to a new folder."""
    text = counts.select(event_time_text(F.col("start_time")).alias("start_time"),
                         event_time_text(F.col("end_time")).alias("end_time"),
                         _escaped(F.col("video_id")).alias("video_id"), F.col("view_count").cast("string"))
    text.write.options(quoteAll="true", **CSV).csv(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Counts from CSV text, one row per line, with their types.

    A line with other columns, or with a time or count that is none, fails the read with that value:
    skipping it would lose views.
    """
    text = (spark.read.schema(", ".join(f"{c} string" for c in COUNT_COLUMNS))
            .options(mode="FAILFAST", enforceSchema="false", **CSV).csv(path))
    typed = typed_counts(text.withColumns({f"_{c}": F.col(c) for c in COUNT_COLUMNS}))

    def checked(column: str) -> Column:
        wrong = F.col(column).isNull() & F.col(f"_{column}").isNotNull()
        message = F.concat(F.lit(f"not a value of {column}: "), F.col(f"_{column}"))
        return F.when(wrong, F.raise_error(message).cast(typed.schema[column].dataType)).otherwise(F.col(column)).alias(column)

    return typed.select(checked("start_time"), checked("end_time"), _unescaped(F.col("video_id")).alias("video_id"),
                        checked("view_count"))
