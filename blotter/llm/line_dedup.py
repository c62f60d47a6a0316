"""Removal of boilerplate lines by their frequency within a site.

A line that a large part of a host's pages repeat is navigation, licence text
or the like, however common or rare it is elsewhere.  The longer a line, the less
likely pages share it by chance, so the share that it needs falls with its
length.  Such a line can also come from copies of a whole page, so one text keeps
it.  Pages are counted per host and line on 64-bit hashes, so no text is shuffled
for counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

#: Lines holding nothing but white space separate paragraphs and are never boilerplate.
HAS_WORD = r"[^\x20\x09-\x0D]"
#: Up to this many characters a line needs the full share of pages.
SHORT_LINE = 20


def line_keys(text: Column) -> Column:
    """``line_key``, a hash, and ``length`` of a text's distinct lines that hold a word, without outer white space."""
    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda line: F.trim(line)), lambda line: line.rlike(HAS_WORD))
    return F.transform(F.array_distinct(lines), lambda line: F.struct(F.xxhash64(line).alias("line_key"), F.length(line).alias("length")))


def spared_key(line_key: Column | str, page_key: Column | str) -> Column:
    """Stands for a line in the one text that keeps it."""
    return F.xxhash64(line_key, page_key)


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                      least_pages: int = 5) -> DataFrame:
    """``host``, ``line_keys``, ``spared``: the lines on more than a certain share of the host's pages.

    The share is ``ratio`` for lines of up to ``SHORT_LINE`` characters and
    falls in proportion to the length of longer ones: a line ten times as long
    needs a tenth.  A line must be on ``least_pages`` pages at least.  As the
    lines found fill a fixed part of the host's text each, their list is
    bounded by the length of its average page, however many pages it has.
    ``spared`` has a ``spared_key`` for each line on no more than ``ratio`` of
    the pages: the one text that keeps it, so that no passage is lost for good.
    Pages without a host form one group, null.
    """
    lines = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("page_key"),
                         F.inline(line_keys(F.col(text))))
    counted = (lines.groupBy("host", "line_key").agg(F.count("*").alias("pages"), F.max("length").alias("length"),
                                                    F.min("page_key").alias("page_key"))
               .filter(F.col("pages") >= least_pages))
    totals = pages.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("host_pages"))
    return (counted.join(totals, counted["host"].eqNullSafe(totals["host"]))
            .filter(F.col("pages") * F.greatest("length", F.lit(SHORT_LINE)) > ratio * SHORT_LINE * F.col("host_pages"))
            .groupBy(counted["host"]).agg(
                F.collect_list("line_key").alias("line_keys"),
                F.collect_list(F.when(F.col("pages") <= ratio * F.col("host_pages"), spared_key("line_key", "page_key")))
                .alias("spared")))


def drop_boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                           least_pages: int = 5, dropped: str | None = None) -> DataFrame:
    """Pages with the boilerplate lines of their host removed from ``text``, all rows and columns kept.

    ``dropped`` names a column for the number of lines removed.  Null texts
    stay null, and a text of boilerplate alone becomes empty.  The lines found
    are written first, so that Spark knows their size when it plans the join
    and sends them to the pages if they are few.
    """
    found = materialize(boilerplate_lines(pages, host, text, ratio, least_pages), "boilerplate-lines")
    known = found.select(F.col("host").alias("_host"), F.col("line_keys").alias("_line_keys"),
                         F.col("spared").alias("_spared"))
    lines = F.split(F.col(text), "\n", -1)


    def stays(line: Column) -> Column:
        key = F.xxhash64(F.trim(line))
        return ~F.array_contains("_line_keys", key) | F.array_contains("_spared", spared_key(key, F.col("_page_key")))

    kept = F.filter(lines, stays)
    joined = (pages.withColumn("_page_key", F.xxhash64(text))
              .join(known, pages[host].eqNullSafe(known["_host"]), "left"))
    lean = F.when(F.col("_line_keys").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [lean.alias(text) if c == text else F.col(c) for c in pages.columns if c != dropped]
    if dropped:
        gone = F.when(F.col("_line_keys").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
        columns.append(F.coalesce(F.when(F.col(text).isNull(), F.lit(0)).otherwise(gone), F.lit(0)).alias(dropped))
    return joined.select(*columns)
