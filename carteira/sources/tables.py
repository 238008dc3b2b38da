"""Reading raw tables and writing layer tables in the session catalog.

Layer tables live in one database per layer, named ``<namespace>_<layer>``
(the session catalog accepts two-part names only).  Every write replaces the
table's rows and schema and is followed by its description, because an
overwrite clears the description.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_users", "raw_transactions", "status_updates")


def raw_path(data_dir: str, name: str) -> str:
    """Location of a raw Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw Parquet table."""
    return spark.read.parquet(raw_path(data_dir, name))


def layer_database(namespace: str, layer: str) -> str:
    return f"{namespace}_{layer}"


def table_name(namespace: str, layer: str, table: str) -> str:
    """Fully qualified ``database.table`` name of a layer table."""
    return f"`{layer_database(namespace, layer)}`.`{table}`"


def incoming_name(name: str) -> str:
    """Where a table's next version is registered until it takes the table's name."""
    database, table = (part.strip("`") for part in name.split("."))
    return f"`{database}`.`{table}__incoming`"


def finish_replacement(spark: SparkSession, name: str) -> None:
    """Give a table its new version if a run dropped the old one and then stopped.

    A version is registered only once all of its rows are written, so it is
    complete.  Does nothing to a table that exists.
    """
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(incoming_name(name)):
        try:
            spark.sql(f"ALTER TABLE {incoming_name(name)} RENAME TO {name}")
        except AnalysisException:
            if not spark.catalog.tableExists(name):
                raise


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table."""
    finish_replacement(spark, name)
    return spark.table(name)


def ensure_schema(spark: SparkSession, database: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", bucket_by: str | None = None, buckets: int | None = None) -> None:
    """Replace a table's rows and schema (optionally bucketed by one key column).

    Rows go to a folder of their own under the database's location, and the
    table moves there once they are complete.  ``df`` may therefore read the
    table, and a folder left by an earlier session is never in the way.  Folders
    of earlier versions stay for their readers.  A run that stops at any point
    leaves either version: ``finish_replacement`` completes the last step.
    """
    spark = df.sparkSession
    database, table = (part.strip("`") for part in name.split("."))
    location = spark.catalog.getDatabase(database).locationUri
    incoming = incoming_name(name)
    finish_replacement(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {incoming}")
    writer = df.write.format(fmt).option("path", f"{location}/{table}-{uuid.uuid4().hex[:12]}")
    if bucket_by is not None:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = writer.bucketBy(n, bucket_by)
    writer.saveAsTable(incoming)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    finish_replacement(spark, name)


def comment_table(spark: SparkSession, name: str, text: str) -> None:
    """Attach a description to a table (bound parameter, so quotes are safe)."""
    spark.sql(f"COMMENT ON TABLE {name} IS :text", args={"text": text})


def table_comment(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def write_layer_table(spark: SparkSession, df: DataFrame, namespace: str, layer: str, table: str, description: str) -> str:
    """Create the layer database if needed, overwrite the table, describe it."""
    ensure_schema(spark, layer_database(namespace, layer))
    name = table_name(namespace, layer, table)
    overwrite_table(df, name)
    comment_table(spark, name, description)
    return name


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is the session's ``spark.checkpoint.dir`` (as set on the
    SparkContext).  Where it is unset, a local session falls back to its
    warehouse folder and a cluster session is an error.  Callers take a fresh
    sub-folder per run.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_carteira_work")
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark, "checkpoints"))
    return sc.getCheckpointDir()


def merge_into_table(
    spark: SparkSession,
    updates: DataFrame,
    namespace: str,
    layer: str,
    table: str,
    key: str,
    description: str,
) -> DataFrame:
    """Upsert ``updates`` into a layer table keyed by ``key`` and return the table.

    Stored rows whose key appears in ``updates`` are replaced, new keys are
    inserted, other stored rows are kept.  Re-running with the same updates
    leaves the table unchanged.  The table is written bucketed by the key, so
    the next merge shuffles only the updates.
    """
    database = layer_database(namespace, layer)
    name = table_name(namespace, layer, table)
    ensure_schema(spark, database)
    finish_replacement(spark, name)
    if spark.catalog.tableExists(name):
        stored, new = spark.table(name).alias("stored"), updates.withColumn("_new", F.lit(True)).alias("new")
        merged = stored.join(new, F.col(f"stored.`{key}`") == F.col(f"new.`{key}`"), "full_outer").select(
            *[F.when(F.col("_new"), F.col(f"new.`{c}`")).otherwise(F.col(f"stored.`{c}`")).alias(c) for c in updates.columns]
        )
    else:
        merged = updates
    overwrite_table(merged, name, bucket_by=key)
    comment_table(spark, name, description)
    return spark.table(name)
