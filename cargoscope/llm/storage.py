"""Intermediate tables and binary shards on storage that every executor shares."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import BinaryIO

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage: what follows survives a lost executor without repeating the
    work behind ``df``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_place(docs: DataFrame) -> Column:
    """The place of each row of a written table in the order of its writing; it ascends with gaps.

    ``docs`` must come straight from the reader.  The bits are the number of the writing task
    (21), of its file (10) and of the row in the file (32).
    """
    name = docs["_metadata.file_name"]
    task, file = (F.regexp_extract(name, p, 1) for p in (r"^part-(\d+)", r"-c(\d+)\."))
    return (F.shiftleft(task.cast("long"), 42) + F.shiftleft(F.coalesce(file.try_cast("long"), F.lit(0)), 32)
            + docs["_metadata.row_index"])


def work_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def publish(uri: str, write: Callable[[BinaryIO], None]) -> None:
    """Write a file under a temporary name and rename it once it is complete.

    A retried or duplicated task replaces the file with the same bytes, and readers
    never see a partial one.
    """
    fs, path = _resolve(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(part, compression=None) as out:
        write(out)
    fs.move(part, path)


def open_shard(uri: str) -> BinaryIO:
    """Open a published file for random access."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)
