"""File, database and socket sources.

Readers that are a single Spark call (``spark.read.text``, ``spark.read.json``,
``spark.createDataFrame``) are used directly by the jobs; the functions here
add what a plain call does not: partition pruning on a day folder, positional
fields without quoting, parallel JDBC slices, and stream options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.text import split_literal


def schema_from_names(names: str) -> StructType:
    """A schema of nullable text fields from a string of space-separated names."""
    return StructType([StructField(n, StringType(), True) for n in names.split()])


def scan_day_folder(spark: SparkSession, root: str, day: int, column: str = "p_day_id") -> DataFrame:
    """Text lines of one ``<column>=<day>`` folder under ``root``.

    The folder layout is discovered as a partition column, so the filter prunes
    every other day's files before any is opened.
    """
    return spark.read.text(root).where(F.col(column) == day)


def scan_delimited(lines: DataFrame, schema: StructType, column: str = "value", sep: str = ",") -> DataFrame:
    """Split lines on every ``sep`` and name the pieces by position.

    No quoting and no trimming; missing pieces are null and extra pieces are
    ignored. Pieces are cast to the schema's types.
    """
    parts = lines.select(split_literal(column, sep).alias("_p"))
    return parts.select(*[F.get(F.col("_p"), i).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


def read_delimited_files(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                         null_value: str | None = None, header: bool = False) -> DataFrame:
    """Delimited text files read with a declared schema, quoting turned off.

    Values are not trimmed; short lines give nulls; ``null_value`` (for
    example ``?``) marks missing values.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("quote", "\u0000")
              .option("header", str(header).lower()).option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              where: str | None = None, columns: list[str] | None = None, **options: str) -> DataFrame:
    """A database table read in parallel slices of ``partition_column``.

    With a partition column, bounds and a slice count, Spark issues one query
    per slice, so the table is read by many tasks instead of one connection.
    ``where`` and ``columns`` are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load()
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def stream_text_folder(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files as they appear in ``folder`` (oldest first), with the file path."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file"))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket (a test source: it keeps no offsets and cannot replay)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Whole files as rows ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def idx_file_table(files: DataFrame, pattern: str = r"(train|test)-(images|labels)-(\d+)") -> DataFrame:
    """Split, kind and shard of IDX files read with ``read_binary_files``, taken from their names."""
    name = F.regexp_extract(F.col("path"), pattern, 0)
    return files.select(
        "path",
        F.regexp_extract(name, pattern, 1).alias("split"),
        F.regexp_extract(name, pattern, 2).alias("kind"),
        F.regexp_extract(name, pattern, 3).cast("int").alias("shard"),
        "content",
    )


def write_stream_batches(frames: list[DataFrame], folder: str) -> list[str]:
    """Write each DataFrame as one Parquet file of its own, in order, for a file stream to replay.

    Each frame goes to its own subfolder ``batch-<n>``. Read back with
    ``option("recursiveFileLookup", "true")`` and
    ``option("maxFilesPerTrigger", 1)``, each frame becomes one micro-batch
    (files are taken oldest first).
    """
    paths = []
    for i, frame in enumerate(frames):
        path = f"{folder.rstrip('/')}/batch-{i:06d}"
        frame.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths
