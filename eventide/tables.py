"""Readers for the input tables, by name, from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def _storage(spark: SparkSession, path: str):
    """The file system that holds ``path``, whatever its scheme, and the path in it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The Parquet rows under ``folder``, or None if the folder does not exist.

    Any other failure to read is an error: a job must not take damaged
    history for no history.
    """
    files, place = _storage(spark, folder)
    return spark.read.parquet(folder) if files.exists(place) else None


def subfolder_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of ``column`` that have a folder ``<folder>/<column>=<value>``, in order."""
    files, place = _storage(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return sorted(name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}="))


def written_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches written as ``<folder>/batch=<id>``, in order."""
    return sorted(map(int, subfolder_values(spark, folder, "batch")))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table as a file stream source.

    A file stream watches a folder. A table written as a folder of part files
    is watched itself; for a table in one file, the stream watches
    ``data_dir`` and keeps only that file.
    """
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    files, place = _storage(spark, path)
    if files.getFileStatus(place).isDirectory():
        return spark.readStream.schema(schema).parquet(path)
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", f"{name}.parquet")
            .parquet(data_dir))
