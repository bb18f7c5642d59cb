"""Small file-system helpers on Hadoop's FileSystem, so any URI Spark can read works.

Used only for metadata: listing dated folders, checking and writing
completion markers, and peeking at the first bytes of a landing file.
No table data passes through these helpers.
"""

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"
# Beside the completion marker of a state version that needs no earlier one.
WHOLE = "_WHOLE"
# Options for tables with a row for each user. Their ids are random text, which Spark's default codec leaves as long as it is.
PACKED = {"compression": "zstd"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, directories: bool | None = None) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if directories is None or bool(status.isDirectory()) == directories:
            names.append(status.getPath().getName())
    return sorted(names)


def complete_children(spark: SparkSession, path: str, marker: str = MARKER) -> set[str]:
    """Names of the folders directly under ``path`` that hold a completion marker, or another one.

    One glob lists every marker at once, instead of one existence check per
    folder, so a history of thousands of dated folders costs one listing.
    """
    fs, p = _fs_and_path(spark, f"{path.rstrip('/')}/*/{marker}")
    found = fs.globStatus(p)
    if found is None:
        return set()
    return {status.getPath().getParent().getName() for status in found}


def mark_complete(spark: SparkSession, folder: str, marker: str = MARKER) -> None:
    """Write an empty completion marker, or another one, into ``folder``."""
    fs, p = _fs_and_path(spark, f"{folder.rstrip('/')}/{marker}")
    fs.create(p, True).close()


def first_char(spark: SparkSession, path: str, limit: int = 4096) -> str:
    """First non-blank character of a text file, reading at most ``limit`` bytes."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        head = bytearray()
        while len(head) < limit:
            b = stream.read()
            if b < 0:
                break
            head.append(b)
            text = head.decode("utf-8", errors="ignore").lstrip("﻿ \t\r\n")
            if text:
                return text[0]
        return ""
    finally:
        stream.close()
