"""Remove boilerplate lines: those found on too large a share of their site's pages.

A line's share is the number of the site's pages that contain it, divided by
all pages of the site.  Lines are counted by a 128-bit hash, once a page, with
partial sums before the shuffle, so a site holding a third of all pages or a
line on millions of them adds one row per task.

The lines to drop are few: a site whose pages have L different lines on
average has at most ``L / max_share`` of them.  They are stored, counted and
then broadcast, or beyond ``BROADCAST_ROWS`` joined by site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.llm.common import broadcast_up_to, stored, text_or_empty

BROADCAST_ROWS = 100_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """128 bits that stand for a line without its outer spaces."""
    line = F.trim(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def line_shares(pages: DataFrame, *, site: str, text: str) -> DataFrame:
    """``site, line, pages, site_pages, share`` of every line that is not blank."""
    own = pages.select(F.col(site).alias("site"), text_or_empty(text).alias("text")).where("site is not null")
    counts = (
        own.select("site", F.explode(F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    totals = own.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    return counts.join(totals, "site").withColumn("share", F.col("pages") / F.col("site_pages"))


def drop_boilerplate_lines(
    pages: DataFrame, *, site: str = "source", text: str = "text", max_share: float = 0.07, min_pages: int = 5
) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``lines_dropped``.

    A line goes if it is on more than ``max_share`` of its site's pages and on
    ``min_pages`` of them at least; on smaller sites shares say nothing.
    Furniture fills about a tenth of a site's pages or more, a little less on
    some sites by chance; the default lies clearly below that, and above what
    ordinary lines reach.  A page whose lines would all go is a copy of other pages, not furniture
    around a page of its own: it stays whole, for document de-duplication.

    Every row counts as a page, repeated rows too.  Blank lines stay.  Pages
    without a site, null texts and empty texts stay as they are, with 0
    dropped.  An existing ``lines_dropped`` column is replaced.
    """
    worst = line_shares(pages, site=site, text=text).where((F.col("pages") >= min_pages) & (F.col("share") > max_share))
    by_site = stored(worst.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_worst")), "boilerplate")
    size = by_site.agg(F.sum(F.size("_worst"))).first()[0] or 0
    by_site = broadcast_up_to(by_site, BROADCAST_ROWS) if size <= BROADCAST_ROWS else by_site

    joined = pages.join(by_site, pages[site] == by_site["_site"], "left")
    kept = F.filter(_lines(F.col(text)), lambda x: (F.trim(x) == "") | ~F.array_contains("_worst", _key(x)))
    return (
        joined.withColumn("_kept", F.when(F.col("_worst").isNotNull(), kept))
        .withColumn("_kept", F.when(F.exists("_kept", lambda x: F.trim(x) != ""), F.col("_kept")))
        .withColumn("lines_dropped", F.coalesce(F.size(_lines(F.col(text))) - F.size("_kept"), F.lit(0)))
        .withColumn(text, F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
        .drop("_site", "_worst", "_kept")
    )
