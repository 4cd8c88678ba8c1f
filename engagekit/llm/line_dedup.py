"""Removal of boilerplate lines by how much of their own site they cover.

A menu entry, a licence line or a slogan is rare in the whole corpus but sits
on a large share of one site's pages. Each line is therefore counted per site,
and the count is divided by the number of the site's pages.

Defined results: copies of a page count once, lightly edited ones too, so a page
delivered in many versions keeps its lines; versions share at least about 0.6 of all
their clauses, and none has lines of its own, which other versions don't even hold in
other words, for more than a twelfth of its text: pages that differ in such lines are
separate pages, however much of them is a template; lines are compared without white
space at their ends; blank lines are neither counted nor dropped; a NULL site is a
site of its own; a NULL or empty text stays as it is; very long texts are read whole;
repeated rows are all kept and cleaned alike; an empty table gives an empty result;
columns that aren't named are passed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.llm.tables import free_name, read, sized_for_join

#: Clauses in a page's sketch, those that find its partners, and those that two versions of a page share at least.
SKETCH, FINDING, SHARED = 32, 16, 20
#: Words in a row that tell an edited line from a new one.
RUN = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def page_versions(pages: DataFrame) -> DataFrame:
    """(node, component) for pages (page, text) that have edited copies; a component is one page in all its versions.

    A sketch holds the clause hash next to each of ``SKETCH`` fixed points, so two pages agree in it about
    as often as in all their clauses. Pages are compared with the first page that has the same clause there.
    """
    clauses = F.filter(F.split("text", r"[\n\p{Po}]+"), lambda x: F.trim(x) != "")
    points = [(i * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for i in range(1, SKETCH + 1)]

    def nearest(point: int) -> Column:
        return F.array_min(F.transform("clauses", lambda x: x.bitwiseXOR(F.lit(point))))

    sketches = (pages.select("page", F.transform(clauses, _line_key).alias("clauses")).filter(F.size("clauses") > 0)
                .select("page", F.array(*map(nearest, points)).alias("sketch")).dropDuplicates(["page"]).checkpoint())
    spots = sketches.select("page", F.posexplode(F.slice("sketch", 1, FINDING)).alias("point", "clause"))
    firsts = sized_for_join(spots.groupBy("point", "clause").agg(F.min("page").alias("first"), F.count("*").alias("on"))
                            .filter("on > 1").drop("on"))
    pairs = spots.join(firsts, ["point", "clause"]).filter("page != first").select("page", "first").distinct()
    others = sized_for_join(sketches.join(firsts.select("first").distinct(), F.col("page") == F.col("first"), "left_semi")
                            .select(F.col("page").alias("first"), F.col("sketch").alias("other")))
    same = F.size(F.filter(F.zip_with("sketch", "other", lambda x, y: x == y), lambda x: x))
    return components(pairs.join(sketches, "page").join(others, "first").filter(same >= SHARED)
                      .select(F.col("page").alias("a"), F.col("first").alias("b")))


def pages_with_own_lines(pages: DataFrame, min_pages: int) -> DataFrame:
    """Pages (page) among those of a component (component, page, text) that hold lines of their own.

    A line is a page's own if half of its runs of ``RUN`` words stand on no other page of the component. An
    edited line keeps most of its runs, a new one hardly any. Components under ``min_pages`` pages are left out.
    """
    large = pages.groupBy("component").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    pages = pages.join(sized_for_join(large.select("component")), "component", "left_semi")
    lines = pages.select("component", "page", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.trim(x)))).alias(
        "line")).filter("line != ''").withColumn("key", F.xxhash64("line"))
    places = lines.groupBy("component", "key").agg(F.min("page").alias("page"), (F.min("page") != F.max("page")).alias("shared"))
    words = lines.join(places, ["component", "key", "page"]).withColumn("words", F.split("line", "\\s+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - RUN + 1, F.lit(1)))
    runs = words.select("component", "key", "page", "shared", F.size("words").alias("length"), F.size(starts).alias("runs"),
                        F.explode(F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, RUN)))).alias("run"))
    others = Window.partitionBy("component", "run")
    new = runs.withColumn("on_one_page", F.min("page").over(others) == F.max("page").over(others)).filter(
        "on_one_page AND NOT shared")
    own = new.groupBy("page", "key").agg(F.count("*").alias("new"), F.max("runs").alias("runs"), F.max("length").alias("length")).filter(
        "2 * new >= runs").groupBy("page").agg(F.sum("length").alias("own"))
    return pages.join(own, "page").filter(12 * F.col("own") > F.size(F.split("text", "\\s+"))).select("page")


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """Lines on more than ``max_ratio`` of their site's pages and on ``min_pages`` pages at least.

    Returns (site, keys): the hashes of each site's boilerplate lines. A site has at most
    (mean lines per page / max_ratio) of them, however many pages it has.
    """
    pages = docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    alike = page_versions(pages.select("page", "text")).checkpoint()
    in_groups = pages.select("page", "text").join(sized_for_join(alike), F.col("page") == F.col("node")).dropDuplicates(["page"])
    own = pages_with_own_lines(in_groups.select("component", "page", "text"), min_pages)
    versions = sized_for_join(alike.join(own, F.col("node") == F.col("page"), "left_anti"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    pages = (pages.select("site", "page", F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
             .join(versions, F.col("page") == F.col("node"), "left")
             .select("site", F.coalesce("component", "page").alias("page"), "lines"))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    per_line = (pages.select("site", "page", F.explode("lines").alias("key"))
                .groupBy("site", "key").agg(F.count_distinct("page").alias("on"))
                .filter(F.col("on") >= min_pages))
    return (per_line.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("on") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("key").alias("keys")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = 0.02, min_pages: int = 5,
                     dropped: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; ``dropped`` names a column for their number."""
    bad = sized_for_join(boilerplate_lines(docs, site, text, max_ratio, min_pages))
    of, keys, lines, kept = (free_name(docs, n) for n in ("_of", "_keys", "_lines", "_kept"))
    joined = docs.join(bad.select(F.col("site").alias(of), F.col("keys").alias(keys)),
                       docs[site].eqNullSafe(F.col(of)), "left")
    out = (joined.withColumn(lines, F.split(text, "\n"))
           .withColumn(kept, F.when(F.col(keys).isNull(), F.col(lines)).otherwise(
               F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col(keys), _line_key(x))))))
    columns = [F.array_join(kept, "\n").alias(text) if c == text else F.col(c) for c in docs.columns]
    if dropped:
        columns.append(F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias(dropped))
    return out.select(columns)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its site's boilerplate lines removed: doc_id, source, text, lines dropped."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped="lines_dropped")
