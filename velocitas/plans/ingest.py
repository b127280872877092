"""Loading the raw card export into the typed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, EXPORT_BASE_TIME, TRANSACTION_COLUMNS
from velocitas.operators import ingest as I
from velocitas.session import artifact_dir
from velocitas.sources.export import read_card_export_csv
from velocitas.sources.releases import new_folder, publish
from velocitas.sources.tables import read_card_export


def card_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot be loaded, each with the first reason it fails."""
    typed = I.type_export(read_card_export(spark, tables_dir))
    return typed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")


def assign_load_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense 1..N load-order id for every export line, valid or not."""
    lines = read_card_export(spark, tables_dir).select("source_file", "line_no")
    return I.with_load_ids(lines).select("source_file", "line_no", "load_id")


def derive_event_time(spark: SparkSession, tables_dir: str, base: str = EXPORT_BASE_TIME) -> DataFrame:
    """Event time of every export line: base plus Time seconds; null when Time is not a number."""
    lines = read_card_export(spark, tables_dir)
    return lines.select("source_file", "line_no", I.event_time(I.parse_number("Time"), base).alias("ts"))


def typed_lines(lines: DataFrame, folder: str, base: str = EXPORT_BASE_TIME) -> DataFrame:
    """Type every export line once, in a new ``folder`` by ``accepted``; what was not accepted is the quarantine."""
    columns = ["source_file", "line_no", "reason", "ts", "amount", *COMPONENTS, "label"]
    typed = I.type_export(lines, base).select(*columns, F.col("reason").isNull().alias("accepted"))
    typed.write.partitionBy("accepted").parquet(folder)
    return lines.sparkSession.read.schema(typed.schema).parquet(folder)


def load_report(typed: DataFrame) -> DataFrame:
    """One row: lines loaded and rejected, and the share of frauds among the loaded."""
    loaded = F.count_if("accepted")
    return typed.agg(
        loaded.alias("n_loaded"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.try_divide(F.count_if(F.col("accepted") & (F.col("label") == 1)), loaded).alias("fraud_rate"),
    )


def load_export(lines: DataFrame, folder: str, base: str = EXPORT_BASE_TIME) -> dict[str, str]:
    """Load export lines into new folders: ``lines``, ``transactions`` and ``report``."""
    I.require_export_columns(lines)
    paths = {name: f"{folder}/{name}" for name in ("lines", "transactions", "report")}
    typed = typed_lines(lines, paths["lines"], base)
    load_report(typed).coalesce(1).write.json(paths["report"])
    I.number_transactions(typed.filter("accepted")).write.parquet(paths["transactions"])
    return paths


def ingest_card_export(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    base: str = EXPORT_BASE_TIME,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the export into the transaction table, quarantining bad lines.

    Required columns are checked first.  Each load writes to new folders below
    ``output``: the typed lines (the rejected ones with their reason), the
    transactions, and a report with row counts and fraud rate.  They become
    current together once all are complete, so a failed load changes nothing.
    Returns the loaded rows.  With ``csv_path`` the export is read from CSV
    files instead of the line table.
    """
    lines = read_card_export_csv(spark, csv_path) if csv_path else read_card_export(spark, tables_dir)
    root = output or artifact_dir(spark, "transactions", tables_dir)
    paths = load_export(lines, new_folder(root, "loads"), base)
    publish(spark, root, paths)
    return spark.read.parquet(paths["transactions"]).select(*TRANSACTION_COLUMNS)


def ingest_csv_exports(spark: SparkSession, csv_path: str, output: str | None = None, base: str = EXPORT_BASE_TIME) -> DataFrame:
    """Type the lines of CSV exports whose headers may differ; returns the accepted ones.

    Fails before anything is written if a file lacks a required column.  The
    typed lines, with the rejected ones and their reasons, and the report
    become current together below ``output``.
    """
    lines = read_card_export_csv(spark, csv_path)
    root = output or artifact_dir(spark, "export-lines", csv_path)
    folder = new_folder(root, "loads")
    typed = typed_lines(lines, f"{folder}/lines", base)
    load_report(typed).coalesce(1).write.json(f"{folder}/report")
    publish(spark, root, {"lines": f"{folder}/lines", "report": f"{folder}/report"})
    return typed.filter("accepted").select("source_file", "line_no", "ts", "amount", *COMPONENTS, "label")


# ---------------------------------------------------------------- reference SQL

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _missing(c: str) -> str:
    return f"(trim({c}) IS NULL OR trim({c}) = '' OR lower(trim({c})) IN ('nan', 'n/a'))"


def _num(c: str) -> str:
    return f"COALESCE(regexp_full_match(trim({c}), {_NUM}), false)"


_REASON = f"""CASE
    WHEN {_missing('"Time"')} THEN 'missing_time'
    WHEN NOT {_num('"Time"')} THEN 'bad_time'
    WHEN {_missing('"Amount"')} THEN 'missing_amount'
    WHEN NOT {_num('"Amount"')} THEN 'bad_amount'
    WHEN NOT COALESCE(trim("Class") IN ('0', '1'), false) THEN 'bad_class'
    WHEN {' OR '.join(f'(NOT {_missing(f"V{i}")} AND NOT {_num(f"V{i}")})' for i in range(1, 29))} THEN 'bad_component'
  END"""

CARD_EXPORT_REJECTS_SQL = f"""
SELECT source_file, line_no, reason FROM (SELECT source_file, line_no, {_REASON} AS reason FROM card_export)
WHERE reason IS NOT NULL
"""

ASSIGN_LOAD_IDS_SQL = """
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file COLLATE C, line_no)::BIGINT AS load_id FROM card_export
"""

_TS = """CASE WHEN {num} THEN TIMESTAMP '2024-01-01 00:00:00'
         + to_microseconds(CAST(round(CAST(trim("Time") AS DOUBLE) * 1e6) AS BIGINT)) END"""

DERIVE_EVENT_TIME_SQL = f"""
SELECT source_file, line_no, {_TS.format(num=_num('"Time"'))} AS ts FROM card_export
"""

INGEST_CARD_EXPORT_SQL = f"""
WITH ok AS (SELECT * FROM card_export WHERE {_REASON} IS NULL),
     ids AS (SELECT *, row_number() OVER (ORDER BY source_file COLLATE C, line_no)::BIGINT AS id FROM ok)
SELECT id, {_TS.format(num=_num('"Time"'))} AS ts,
       CAST((('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 5000) + 1 AS VARCHAR) AS card_id,
       CAST(trim("Amount") AS DOUBLE) AS amount,
       {', '.join(f'CASE WHEN {_num(f"V{i}")} THEN CAST(trim(V{i}) AS DOUBLE) END AS v{i}' for i in range(1, 29))},
       CAST(trim("Class") AS INTEGER) AS label
FROM ids
"""
