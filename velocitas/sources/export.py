"""Reading card export CSV files into the export line table.

Every cell is read as text with a fixed schema (no type inference pass), so
dirty cells survive to validation.  Files may differ in the order, letter case
and number of their columns: those with the same header are read together.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocitas.operators.ingest import EXPORT_COLUMNS
from velocitas.operators.ordering import ordered_running

REQUIRED = ["Amount", "Class"]
LINE_KEY = ["source_file", "line_no"]
# What a column counts as in a file that lacks it.
ABSENT = {"Time": "0", **{c: "0.0" for c in EXPORT_COLUMNS if c.startswith("V")}}


def header_names(line: str) -> list[str]:
    return [name.strip().strip('"') for name in line.lstrip("\ufeff").split(",")]


def export_header(line: str) -> dict[str, str]:
    """The header's own name of each known column it has, matched without regard to case.

    Raises ``ValueError`` if a required column is absent or a name occurs twice.
    """
    names = header_names(line)
    by_lower = {name.lower(): name for name in names}
    if len(by_lower) < len(names):
        raise ValueError(f"the export's header names a column twice: {line}")
    absent = [c for c in REQUIRED if c.lower() not in by_lower]
    if absent:
        raise ValueError(f"the export has no column {', '.join(absent)}")
    return {c: by_lower[c.lower()] for c in [*LINE_KEY, *EXPORT_COLUMNS] if c.lower() in by_lower}


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The export files below ``path``, by header line: one short row per file."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    starts = lines.filter("start = 0").withColumn("row", F.monotonically_increasing_id())
    files: dict[str, list[str]] = {}
    for row in starts.groupBy("file").agg(F.min_by("value", "row").alias("header")).orderBy("file").collect():
        files.setdefault(row["header"], []).append(unquote(row["file"]))
    return files


def _read_alike(spark: SparkSession, line: str, files: list[str]) -> DataFrame:
    """Export lines of files that share the header ``line``."""
    header = export_header(line)
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", False)
        .schema(T.StructType([T.StructField(name, T.StringType()) for name in header_names(line)]))
        .csv(files)
    )
    cells = [F.col(f"`{header[c]}`").alias(c) if c in header else F.lit(ABSENT[c]).alias(c) for c in EXPORT_COLUMNS]
    if all(c in header for c in LINE_KEY):
        return raw.select(F.col(header["source_file"]).alias("source_file"), F.col(header["line_no"]).cast("long").alias("line_no"), *cells)
    placed = raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *cells,
    )
    numbered = ordered_running(placed, ["source_file", "_block", "_row"], segment=["source_file"])
    return numbered.select("source_file", (F.col("_seg_pos") + 1).cast("long").alias("line_no"), *EXPORT_COLUMNS)


def read_card_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Card export CSV files (with a header row) as ``source_file, line_no, Time, V1..V28, Amount, Class``.

    Columns are found by name.  In a file without ``Time`` every line has
    offset 0, and an absent component reads as 0.0.  All headers are checked
    before any line is read.  Lines keep the ``source_file`` and ``line_no``
    that they carry.  Otherwise these are the file's name and the line's
    position, which assumes one record per physical line and no blank lines, as
    the export writes them.
    """
    files = files_by_header(spark, path)
    for line in files:
        export_header(line)
    if not files:
        return spark.createDataFrame([], ", ".join(["source_file string", "line_no bigint", *[f"{c} string" for c in EXPORT_COLUMNS]]))
    return reduce(DataFrame.unionByName, [_read_alike(spark, line, own) for line, own in files.items()])
