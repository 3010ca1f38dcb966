"""Message-topic sources.

A topic record has Kafka's source columns: ``key binary, value binary, topic
string, partition int, offset long, timestamp timestamp, timestampType int``.
Records come either from a live broker (``format("kafka")``, needs the Kafka
connector on the classpath) or from a table of already-delivered records with
the same columns (Parquet), read as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """All delivered records of a topic stored as a Parquet table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, schema: str = TOPIC_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream; new files become new micro-batches.

    The table may be one file or a folder of files. A file stream takes a
    single file only through a pattern, hence the one-letter character class.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 fail_on_data_loss: bool = False, **options: str) -> DataFrame:
    """Subscribe to a live topic. ``kafka.*`` options are passed through."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               ending_offsets: str = "latest", **options: str) -> DataFrame:
    """Read a live topic as a batch between two offsets."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
