"""Message topics as streaming (or batch) DataFrames.

Operators only see the columns ``seq``, ``arrived_at``, ``value`` (and
``station`` for reports), so the transport is a parameter: a Kafka topic in
production, or a folder of Parquet/JSON files replaying a topic.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormtally.session import configure


def read_topic_files(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a topic replay, oldest first.

    ``path`` is a folder of Parquet files or one Parquet file (read through
    its folder with a name filter).
    """
    configure(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def arrival_number() -> Column:
    """A number for each Kafka message that rises with its broker timestamp, across topics and partitions.

    Below the milliseconds come the end of the offset and of the partition number, which
    tell apart messages of the same millisecond.
    """
    millis = F.unix_millis("timestamp")
    return (F.shiftleft(millis, 22) + F.shiftleft(F.pmod(F.col("offset"), F.lit(1 << 14)), 8)
            + F.pmod(F.col("partition"), F.lit(1 << 8)))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, keyed_station: bool = False,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset (needs the Kafka connector).

    ``arrived_at`` is the broker timestamp, and ``seq`` numbers messages in its order
    (see ``arrival_number``), so that messages of several topics can be compared; let the
    topics stamp messages on arrival.  A report's station is its message key.
    """
    configure(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    cols = [arrival_number().alias("seq"), F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("value")]
    if keyed_station:
        cols.insert(2, F.col("key").cast("string").alias("station"))
    return raw.select(*cols)


def write_messages(df: DataFrame, path: str, value: str = "value") -> None:
    """Publish one unkeyed message per row as lines of a text topic replay."""
    df.select(F.col(value).alias("value")).write.mode("append").text(path)


def write_kafka_messages(df: DataFrame, servers: str, topic: str, value: str = "value",
                         options: dict[str, str] | None = None) -> None:
    """Publish one unkeyed Kafka message per row (needs the Kafka connector)."""
    (df.select(F.col(value).alias("value")).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).options(**(options or {})).save())
