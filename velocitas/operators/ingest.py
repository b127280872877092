"""Typing and validation of the raw card export.

The export arrives as text cells (``Time``, ``V1..V28``, ``Amount``,
``Class``) keyed by ``source_file`` and ``line_no``.  Cells are trimmed; an
empty cell, ``NaN`` or ``n/a`` (any case) is missing; a number is decimal or
scientific text.  Anything else (a decimal comma, clock text, ``?``,
``#VALUE!``) is not a number.  A line is rejected with the first reason that
applies, in the order of :data:`REJECT_REASONS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, EXPORT_BASE_TIME
from velocitas.functions.time import MICROS
from velocitas.operators.ordering import ordered_running

# Reasons a line cannot be loaded, in the order they are checked.
REJECT_REASONS = ["missing_time", "bad_time", "missing_amount", "bad_amount", "bad_class", "bad_component"]

# Decimal or scientific number text, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EXPORT_COMPONENTS = [f"V{i}" for i in range(1, 29)]
EXPORT_COLUMNS = ["Time", *EXPORT_COMPONENTS, "Amount", "Class"]


def cell(col: str) -> Column:
    """A cell trimmed of spaces."""
    return F.trim(F.col(col))


def is_missing(col: str) -> Column:
    c = cell(col)
    return c.isNull() | (c == "") | F.lower(c).isin("nan", "n/a")


def is_number(col: str) -> Column:
    return F.coalesce(cell(col).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(col: str) -> Column:
    """The cell as a double when it is number text, else null."""
    return F.when(is_number(col), cell(col).cast("double"))


def reject_reason(lines: DataFrame) -> Column:
    """The first reason a line cannot be loaded, or null for a good line."""
    bad_component = F.lit(False)
    for v in EXPORT_COMPONENTS:
        bad_component = bad_component | (~is_missing(v) & ~is_number(v))
    cls = cell("Class")
    return (
        F.when(is_missing("Time"), F.lit("missing_time"))
        .when(~is_number("Time"), F.lit("bad_time"))
        .when(is_missing("Amount"), F.lit("missing_amount"))
        .when(~is_number("Amount"), F.lit("bad_amount"))
        .when(~F.coalesce(cls.isin("0", "1"), F.lit(False)), F.lit("bad_class"))
        .when(bad_component, F.lit("bad_component"))
    )


def require_export_columns(lines: DataFrame) -> None:
    """Fail before anything is written when a required export column is absent."""
    present = set(lines.columns)
    missing = [c for c in ("Amount", "Class") if c not in present]
    if missing:
        raise ValueError(f"card export lacks required column(s): {', '.join(missing)}")


def event_time(seconds: Column, base: str = EXPORT_BASE_TIME) -> Column:
    """``base`` plus ``seconds``, rounded to the nearest microsecond, without a time zone."""
    in_range = F.abs(seconds) < F.lit(1e12)
    micros = F.when(in_range, F.round(seconds * F.lit(float(MICROS)))).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit(base).cast("timestamp_ntz"))


def pseudo_card_id(id_col: Column, seed: int = 42, n_cards: int = 5000) -> Column:
    """Decimal text of (first 8 hex digits of md5('<seed>:<id>')) mod n_cards, plus 1."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.pmod(h, F.lit(n_cards)) + F.lit(1)).cast("string")


def with_load_ids(lines: DataFrame, name: str = "load_id") -> DataFrame:
    """Dense 1-based ids in load order: source_file (code point order), then line_no."""
    return ordered_running(lines, ["source_file", "line_no"]).withColumnRenamed("_pos", name).drop("_total")


def type_export(lines: DataFrame, base: str = EXPORT_BASE_TIME) -> DataFrame:
    """Add ``reason`` and the typed ``ts``, ``amount``, ``v1..v28`` and ``label`` to export lines."""
    require_export_columns(lines)
    typed = {
        "reason": reject_reason(lines),
        "ts": event_time(parse_number("Time"), base),
        "amount": parse_number("Amount"),
        "label": F.when(cell("Class").isin("0", "1"), cell("Class").cast("int")),
    }
    typed.update({v.lower(): parse_number(v) for v in EXPORT_COMPONENTS})
    return lines.withColumns(typed)


def number_transactions(accepted: DataFrame, seed: int = 42, n_cards: int = 5000) -> DataFrame:
    """Typed export lines as transactions with dense ids and pseudo-cards."""
    narrow = accepted.select("source_file", "line_no", "ts", "amount", *COMPONENTS, "label")
    with_ids = with_load_ids(narrow, "id")
    return with_ids.select("id", "ts", pseudo_card_id(F.col("id"), seed, n_cards).alias("card_id"), "amount", *COMPONENTS, "label")


def load_transactions(lines: DataFrame, base: str = EXPORT_BASE_TIME, seed: int = 42, n_cards: int = 5000) -> DataFrame:
    """Accepted export lines as typed transactions with dense ids and pseudo-cards."""
    return number_transactions(type_export(lines, base).filter(F.col("reason").isNull()), seed, n_cards)
