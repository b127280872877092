"""What the text operators share: written intermediate tables and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    ``df`` should be a stored table, since its rows are counted here.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


PLACED = "array<struct<value:string,start:int,end:int>>"


def placed_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, left to right, with their places in code points (end exclusive).

    The matches and the pieces between them come from the same regular
    expression, so the lengths of both add up to each match's place.  With a
    ``group``, which has to start where the match does, its text is the value.
    """
    found = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    groups = [found(group).alias("value")] if group else []
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found(0).alias("match" if group else "value"), *groups)
    start = lambda a, p: a["at"] + F.length(p["before"])
    end = lambda a, p: start(a, p) + F.length(p["value"])
    passed = lambda a, p: start(a, p) + F.length(p["match" if group else "value"])
    return F.aggregate(
        F.filter(pairs, lambda p: p["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(PLACED).alias("found")),
        lambda a, p: F.struct(
            passed(a, p).alias("at"),
            F.concat(a["found"], F.array(F.struct(p["value"].alias("value"), start(a, p).alias("start"), end(a, p).alias("end")))).cast(PLACED).alias("found"),
        ),
        lambda a: a["found"],
    )


def text_before(text: Column, start: Column, chars: int) -> Column:
    return F.substring(text, F.greatest(start - chars, F.lit(0)) + 1, F.least(start, F.lit(chars)))


def text_after(text: Column, end: Column, chars: int) -> Column:
    return F.substring(text, end + 1, F.lit(chars))
