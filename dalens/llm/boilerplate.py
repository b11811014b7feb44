"""Lines that a site repeats on many of its pages, found and dropped with DataFrame functions alone.

For every site, the pages holding a line are divided by the site's page total; lines
above a ratio are boilerplate (menus, notices, footers) and leave the texts.  A page
counts a line once, however often it repeats it.

Copies of a text are one page, and so are near copies: their lines are the text itself,
not boilerplate.  Near copies are told by sketches, the least hash of a text's word
shingles in each of a few bins.  Only texts with a line that is common among distinct
texts need one.  Pages that merely share a long menu have like sketches too; they are told
from near copies by their other lines, whose pairs of words near copies share as well.

Counts combine on the map side, so a site with a large share of the pages and a line
on most of them are reduced before any shuffle.  The texts move once, joined to the
few lines that their own page has to lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 32
ALIKE = 0.7  # share of equal bins from which two texts may be one page
OWN_SHARED = 0.3  # share of word pairs outside common lines from which they are; unrelated prose shares a few in a hundred


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _keyed(pages: DataFrame, site: str, text: str) -> DataFrame:
    """``site_key, text_key, text`` of every page (keys are 64-bit hashes)."""
    return pages.select(F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site_key"), F.xxhash64(F.col(text), F.lit(7)).alias("text_key"), F.col(text).alias("text"))


def _near_copies(texts: DataFrame) -> DataFrame:
    """``site_key, text_key, first_key`` of texts much like another text of their site, which stands for them.

    In every bin, the texts with one least hash are led by the one with the least key.  A
    text belongs to the leader it meets in most bins, if those are enough of both texts' bins.
    """
    words = F.split(F.trim(F.col("text")), "\\s+")
    text = texts.select("site_key", "text_key", words.alias("words"))
    shingles = F.transform("words", lambda x, i: F.xxhash64(x, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)]))
    whole = F.slice(shingles, 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    hashes = text.select("site_key", "text_key", F.explode(whole).alias("hash"))
    least = hashes.groupBy("site_key", "text_key", F.pmod("hash", F.lit(BINS)).alias("bin")).agg(F.min("hash").alias("hash"))
    sketches = least.groupBy("site_key", "text_key").agg(F.collect_list("hash").alias("sketch"))
    bins = sketches.select("site_key", "text_key", F.size("sketch").alias("bins"), F.explode("sketch").alias("hash"))
    leaders = bins.groupBy("site_key", "hash").agg(F.min(F.struct("text_key", "bins")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = bins.join(leaders, ["site_key", "hash"]).groupBy("site_key", "text_key", "bins", "first").agg(F.count(F.lit(1)).alias("equal"))
    alike = met.where((F.col("first.text_key") != F.col("text_key")) & (F.col("equal") >= ALIKE * F.greatest("bins", "first.bins")))
    return alike.groupBy("site_key", "text_key").agg(F.max_by("first.text_key", F.struct("equal", "first.text_key")).alias("first_key"))


def _pairs(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbours in an array of words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))


def _sharing_own_lines(copies: DataFrame, texts: DataFrame, holding: DataFrame) -> DataFrame:
    """Those of ``copies`` whose lines outside ``holding`` (a text's common lines) are mostly in the other text too."""
    keys = ["site_key", "text_key"]
    named = copies.select("site_key", F.explode(F.array("text_key", "first_key")).alias("text_key")).distinct()
    distinct = texts.join(named, keys, "left_semi").groupBy(*keys).agg(F.first("text").alias("text"))
    shared = holding.join(copies, keys, "left_semi").groupBy(*keys).agg(F.collect_set("line_key").alias("common"))
    own = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("common", F.xxhash64(line)))
    words = distinct.join(shared, keys, "left").select(*keys, F.split("text", "\\s+").alias("all"), F.split(F.array_join(own, " "), "\\s+").alias("own"))
    followers = words.select(*keys, _pairs(F.col("own")).alias("own")).join(copies, keys)
    leaders = words.select("site_key", F.col("text_key").alias("first_key"), _pairs(F.col("all")).alias("all"))
    found = F.size(F.array_intersect("own", "all")) >= OWN_SHARED * F.size("own")
    return followers.join(leaders, ["site_key", "first_key"]).where(found).select(*keys, "first_key")


def common_lines(pages: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``site_key, line_key`` of lines on more than ``max_ratio`` and at least ``min_pages`` of a site's pages."""
    keyed = _keyed(pages, site, text)
    often = (F.col("pages") > max_ratio * F.col("site_pages")) & (F.col("pages") >= min_pages)
    held = keyed.select("site_key", "text_key", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), lambda x: F.xxhash64(x)))).alias("line_key")).distinct()
    totals = keyed.groupBy("site_key").agg(F.count_distinct("text_key").alias("site_pages"))
    counts = held.groupBy("site_key", "line_key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    # Near copies only lower a line's count, but they lower the site's total too: one line may
    # then pass that did not before.  So every line on enough texts is counted again.
    maybe = counts.select("site_key", "line_key")
    holding = held.join(maybe, ["site_key", "line_key"], "left_semi")
    texts = keyed.join(holding.select("site_key", "text_key").distinct(), ["site_key", "text_key"], "left_semi")
    copies = _sharing_own_lines(_near_copies(texts), texts, holding)
    fewer = copies.groupBy("site_key").agg(F.count(F.lit(1)).alias("copies"))
    pages_held = holding.join(copies, ["site_key", "text_key"], "left").select("site_key", "line_key", F.coalesce("first_key", "text_key").alias("page_key"))
    again = pages_held.groupBy("site_key", "line_key").agg(F.count_distinct("page_key").alias("pages"))
    sites = totals.join(fewer, "site_key", "left").select("site_key", (F.col("site_pages") - F.coalesce("copies", F.lit(0))).alias("site_pages"))
    return again.join(sites, "site_key").where(often).select("site_key", "line_key")


def without_boilerplate(pages: DataFrame, site: str, text: str = "text", max_ratio: float = 0.08, min_pages: int = 5, dropped: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``; every row stays, in the same columns.

    A line goes if more than ``max_ratio`` of its site's pages, and at least ``min_pages``
    of them, hold it.  Blank lines stay.  A null text stays null, a text of nothing but
    boilerplate becomes empty, and pages without a site form one site together.  Rows with
    equal or nearly equal texts count as one page.  ``dropped`` names an added column with
    the number of lines removed.
    """
    common = common_lines(pages, site, text, max_ratio, min_pages)
    # The whole row travels as one value, so no column of the caller can clash with the keys.
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
        F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site_key"),
        F.xxhash64(F.col(text), F.lit(7)).alias("text_key"),
    )
    held = rows.where(F.col(f"page.`{text}`").isNotNull()).select(
        "site_key", "text_key", F.explode(F.array_distinct(F.transform(F.filter(_lines(F.col(f"page.`{text}`")), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))).alias("line_key")
    )
    leaving = held.join(common, ["site_key", "line_key"], "left_semi").groupBy("site_key", "text_key").agg(F.collect_set("line_key").alias("leaving"))
    joined = rows.join(leaving, ["site_key", "text_key"], "left")
    lines = _lines(F.col(f"page.`{text}`"))
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("leaving"), F.xxhash64(x)))
    cleaned = F.when(F.col("leaving").isNull(), F.col(f"page.`{text}`")).otherwise(F.array_join(kept, "\n"))
    out = [(cleaned if c == text else F.col(f"page.`{c}`")).alias(c) for c in pages.columns if c != dropped]
    if dropped:
        out.append(F.when(F.col("leaving").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept)).cast("long").alias(dropped))
    return joined.select(*out)
