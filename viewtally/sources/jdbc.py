"""Count tables in a database: merges that run as one transaction per micro-batch.

Each merge writes the batch to a staging table through Spark's JDBC writer, then runs one
statement on the database inside a transaction, so readers see a batch applied wholly or not at
all. The statements use PostgreSQL's ``INSERT ... ON CONFLICT``; ``options`` are Spark's JDBC
options (``url``, ``user``, ``password``, ``driver``), supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REPLACE_HOURLY = """
INSERT INTO {table} (start_time, end_time, video_id, view_count)
SELECT start_time, end_time, video_id, view_count FROM {staging}
ON CONFLICT (start_time, end_time, video_id) DO UPDATE SET view_count = EXCLUDED.view_count
"""

ADD_TOTALS = """
INSERT INTO {table} (video_id, views_count)
SELECT video_id, views FROM {staging}
ON CONFLICT (video_id) DO UPDATE SET views_count = {table}.views_count + EXCLUDED.views_count
"""

CLAIM_BATCH = """
INSERT INTO {ledger} (source, batch_id) VALUES (?, ?) ON CONFLICT DO NOTHING
"""


def _connect(spark, options: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name in ("user", "password"):
        if name in options:
            props.setProperty(name, options[name])
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)
    conn.setAutoCommit(False)
    return conn


def _stage(batch: DataFrame, options: dict[str, str], staging: str) -> None:
    (batch.write.format("jdbc").mode("overwrite").option("truncate", "true")
     .options(**options).option("dbtable", staging).save())


def merge_replace(batch: DataFrame, options: dict[str, str], table: str, staging: str) -> None:
    """Insert new hourly keys and overwrite the counts of existing ones. Idempotent."""
    _stage(batch, options, staging)
    conn = _connect(batch.sparkSession, options)
    try:
        conn.createStatement().executeUpdate(REPLACE_HOURLY.format(table=table, staging=staging))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def merge_add_once(batch: DataFrame, options: dict[str, str], table: str, staging: str,
                   ledger: str, source: str, batch_id: int) -> bool:
    """Add per-video views to the totals unless ``(source, batch_id)`` was applied before.

    The ledger row and the addition commit in the same transaction, so a replayed batch adds
    nothing. Returns whether the batch was applied.
    """
    _stage(batch, options, staging)
    conn = _connect(batch.sparkSession, options)
    try:
        claim = conn.prepareStatement(CLAIM_BATCH.format(ledger=ledger))
        claim.setString(1, source)
        claim.setLong(2, batch_id)
        if claim.executeUpdate() == 0:
            conn.rollback()
            return False
        conn.createStatement().executeUpdate(ADD_TOTALS.format(table=table, staging=staging))
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
