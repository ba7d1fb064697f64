"""Scans of the input tables and the paged CSV extract, and table sinks.

Tables are Parquet files named ``<name>.parquet`` inside a folder.  Reads
never select columns themselves: Catalyst prunes the scan to the columns a
plan uses and pushes filters (such as the station filter) into the Parquet
reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stormtally import schemas
from stormtally.session import configure


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows carry costly per-row parsing (JSON values and bodies).
PARSED_TABLES = frozenset({"incident_messages", "api_responses", "report_messages"})


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it has fewer splits than cores.

    A Parquet file with a single row group is read by one task, and every
    narrow step after it (date parsing, JSON decoding) would run there too.
    When the scan already has at least as many partitions as the session's
    default parallelism (the normal case for large inputs) it is returned
    unchanged and no shuffle is added.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the scan as is
        return df
    return df.repartition(target) if splits < target else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` of the folder ``base``."""
    configure(spark)
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if name in PARSED_TABLES else df


def read_incident_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of CSV page files with the declared four-text schema.

    Each file's header line is skipped; fields are comma separated and
    double-quoted, with doubled quotes inside values.  Every value stays text.
    """
    configure(spark)
    return (spark.read.schema(schemas.INCIDENT_TEXT)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "false").option("mode", "PERMISSIVE")
            .csv(path))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the contents of the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_catalog_table(df: DataFrame, name: str, fmt: str = "orc") -> None:
    """Replace the contents of a table in Spark's catalog, or create it."""
    df.write.mode("overwrite").format(fmt).saveAsTable(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others survive."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .format(fmt).partitionBy(*partition_by).save(path))


ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path`` on any file system, or None where none has been written.

    Only a missing or empty folder counts as absent; any other error is raised.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ABSENT:
            return None
        raise
