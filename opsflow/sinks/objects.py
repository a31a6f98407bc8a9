"""Operations on whole files of any Hadoop-compatible store (local, HDFS, S3A, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Location, size and modification time (in milliseconds) of the files that match a path pattern."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath) or []
    return [(status.getPath().toString(), status.getLen(), status.getModificationTime()) for status in found if status.isFile()]


def move_files(moves: DataFrame) -> None:
    """Rename every ``source`` to its ``target`` (two path columns), one after the other on the driver.

    A file that a stopped run has moved already is left alone; anything else that can't be moved is an error.
    """
    spark = moves.sparkSession
    for row in moves.select("source", "target").toLocalIterator():
        fs, source = _fs(spark, row.source)
        _, target = _fs(spark, row.target)
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target) and (fs.exists(source) or not fs.exists(target)):
            raise OSError(f"could not move {row.source} to {row.target}")
