"""Results that become current together, and are never overwritten.

Every run of a job writes its tables into new folders.  It then publishes a
release: one row that names those folders.  Readers look up the newest release,
so they see all results of a run or none of them, and a run that fails midway
changes nothing.  Earlier releases stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE_SCHEMA = "number bigint, run string, published_at timestamp, paths map<string,string>"


def data_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a stored table: its path, and its files' sizes and times.

    The files are listed, not read, and by Spark, so any storage it reads will do.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("content"),
    ).first()
    return f"{path.rstrip('/')}|{found['files']}|{found['bytes']}|{found['content']}"


def read_if_written(read) -> DataFrame | None:
    """The result of ``read()``, or None if its folder does not exist yet; other errors stay errors."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def releases(spark: SparkSession, root: str) -> DataFrame:
    """All releases below ``root``, in any order."""
    found = read_if_written(lambda: spark.read.schema(RELEASE_SCHEMA).json(f"{root}/releases"))
    return spark.createDataFrame([], RELEASE_SCHEMA) if found is None else found


def current(spark: SparkSession, root: str) -> dict[str, str]:
    """The folders of the newest release, by name; empty before the first one."""
    newest = releases(spark, root).orderBy(F.desc("number"), F.desc("published_at"), F.desc("run")).first()
    return dict(newest["paths"]) if newest else {}


def publish(spark: SparkSession, root: str, paths: dict[str, str], *, alone: bool = False) -> None:
    """Make ``paths`` current in one step.  Names that they leave out keep their folder, unless ``alone``."""
    last = releases(spark, root).agg(F.max("number")).first()[0] or 0
    kept = {} if alone else current(spark, root)
    row = spark.createDataFrame([(last + 1, uuid.uuid4().hex, kept | paths)], "number bigint, run string, paths map<string,string>")
    row.coalesce(1).withColumn("published_at", F.current_timestamp()).write.mode("append").json(f"{root}/releases")


def new_folder(root: str, name: str) -> str:
    """A folder below ``root`` that no other run writes to."""
    return f"{root}/{name}/{uuid.uuid4().hex[:12]}"
