"""A Merkle manifest of a dataset: one root hash that vouches for every row, and a proof for each.

Rows are leaves of a tree per group, in the order of their ids; the groups' roots are
the leaves of one more tree. A leaf's place is its id's rank in the group's bitmap of
ids: the bits of 64 ids make a word, only words with ids exist, and a directory holds
how many ids come before each word. So no group is sorted. Leaves then fill the slots
of blocks keyed by place, and a block is reduced by several levels at once.

Defined results: NULL is a value of its own in every column and makes a group of its own;
rows without an id and rows that repeat one of their group come after all others of the
group, by id and leaf, each as a leaf of its own; texts of any length are hashed whole; an
empty table gives an empty manifest. Only the named columns are read, so others can't clash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.tables import read, written

#: Nodes under one parent, and tree levels that one shuffle reduces.
FAN, LEVELS = 3, 4
BLOCK = FAN ** LEVELS
#: Bits of an id by directory level above its place in a word of 64; they bound the entries under one of the next level.
DIRECTORY_BITS = (18, 20, 20)


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 over all values, each as ``length:value``, or ``-`` where it is NULL."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` stored in ``order``, with each row's ``place`` from 0; partitions are counted, never gathered."""
    rows = written(df.orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "manifest/numbered")
    part = F.shiftright("row", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))  # one row per partition
    return rows.join(parts, part == F.col("part")).withColumn(
        "place", F.col("before") + F.col("row") - F.shiftleft("part", 33)).drop("row", "part", "before")


def _directory(rows: DataFrame) -> DataFrame:
    """Words of every group's bitmap: tree, word, bits, rows, and how many ids are ``before`` it and in ``total``."""
    words = written(rows.filter("id IS NOT NULL").groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS INT))")).alias("bits"), F.count("*").alias("rows")), "manifest/bitmaps")
    counts, levels = words.select("tree", F.col("word").alias("at"), F.bit_count("bits").cast("long").alias("n")), []
    for bits in DIRECTORY_BITS:
        earlier = Window.partitionBy("tree", "up").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        level = counts.withColumn("up", F.shiftright("at", bits))
        levels.append(level.select("tree", "at", "up", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("here")))
        counts = level.groupBy("tree", F.col("up").alias("at")).agg(F.sum("n").alias("n"))
    places = counts.select("tree", "at", F.lit(0).cast("long").alias("before"), F.col("n").alias("total"))
    for level in reversed(levels):
        places = level.join(places.withColumnRenamed("at", "up"), ["tree", "up"]).select(
            "tree", "at", (F.col("before") + F.col("here")).alias("before"), "total")
    return words.join(places.withColumnRenamed("at", "word"), ["tree", "word"])


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, leaf, received) with their ``place`` in the tree and its ``total`` number of leaves."""
    # With its sign bit turned, an id's bits rise with it from the least to the greatest.
    rows = rows.withColumn("word", F.shiftrightunsigned(F.col("id").bitwiseXOR(F.lit(-(1 << 63))), 6))
    words = written(_directory(rows), "manifest/directory")
    rank = F.col("before") + F.bit_count(F.expr("shiftleft(bits, CAST(63 - (id & 63) AS INT))")) - 1
    found = rows.join(words, ["tree", "word"], "left")
    repeats = F.col("rows") > F.bit_count("bits")
    columns = ["tree", "id", "leaf", "received"]
    if words.filter(repeats).isEmpty() and rows.filter("id IS NULL").isEmpty():
        return found.select(*columns, rank.alias("place"), "total")

    nth = F.row_number().over(Window.partitionBy("tree", "id").orderBy("leaf"))
    unclear = found.filter(repeats | F.col("id").isNull()).withColumn("nth", nth)
    is_first = F.col("id").isNotNull() & (F.col("nth") == 1)
    late = numbered(unclear.filter(~is_first).select(columns), "tree", "id", "leaf")
    late_per_tree = late.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("late"))
    ids = words.groupBy("tree").agg(F.max("total").alias("ids"))
    totals = late_per_tree.join(ids, "tree", "full").select(
        "tree", "first", F.coalesce("ids", F.lit(0)).alias("ids"), F.coalesce("late", F.lit(0)).alias("late"))
    firsts = found.filter(~repeats).select(*columns, rank.alias("place")).union(
        unclear.filter(is_first).select(*columns, rank.alias("place")))
    total = (F.col("ids") + F.col("late")).alias("total")
    return firsts.join(totals, "tree").select(*columns, "place", total).union(
        late.join(totals, "tree").select(*columns, (F.col("ids") + F.col("place") - F.col("first")).alias("place"), total))


def _parents(nodes: Column) -> Column:
    """The hashes of every ``FAN`` consecutive nodes; the last parent may have fewer."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN))
    return F.transform(starts, lambda start: F.sha2(F.array_join(F.slice(nodes, start, FAN), ""), 256))


def _climbed(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Every tree's blocks, stage by stage from its leaves up, and its root (tree, hash).

    ``leaves``: tree, place, total, hash, item. A block holds its nodes and all ``levels`` above them.
    """
    most = leaves.agg(F.max("total")).first()[0] or 1
    nodes, stages = leaves, []
    while True:
        kid = F.struct((F.col("place") % BLOCK).alias("slot"), *[c for c in ("hash", "item") if c in nodes.columns])
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(kid)).alias("kids"), F.max("total").alias("total"))
        # A tree ends where one node is left, so small trees take fewer levels.
        open_levels = F.filter(F.array(*[F.lit(FAN ** n) for n in range(LEVELS)]), lambda width: F.col("total") > width)
        levels = F.aggregate(open_levels, F.array("kids.hash").cast("array<array<string>>"),
                             lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
        blocks = written(blocks.withColumn("levels", levels), "manifest/blocks")
        stages.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                              F.element_at("levels", -1)[0].alias("hash"))
        most = -(-most // BLOCK)
        if most == 1:
            return stages, nodes.select("tree", "hash")


def _with_siblings(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf's hash, item and ``path``: the hashes beside it and its ancestors, up to the top.

    ``roots`` has each tree's path above its root; its other columns are handed down to the leaves.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    handed = [c for c in roots.columns if c not in ("tree", "path")]
    for stage in reversed(stages):
        kids = stage.join(above, ["tree", "block"]).select(
            "tree", "block", "levels", F.col("path").alias("upper"), *handed, F.posexplode("kids").alias("slot", "kid"))

        def beside(width: Column, level: Column) -> Column:
            nodes, at = F.element_at("levels", level + 1), F.floor(F.col("slot") / width).cast("int")
            first = at - at % FAN
            return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
                            F.array_join(F.slice(nodes, at + 2, first + FAN - 1 - at), "").alias("after"))

        widths = F.slice(F.array(*[F.lit(FAN ** n) for n in range(LEVELS)]), F.lit(1), F.size("levels") - 1)
        above = kids.select("tree", (F.col("block") * BLOCK + F.col("slot")).alias("block"), "kid", *handed,
                            F.concat(F.transform(widths, beside), "upper").alias("path"))
        if stage is not stages[0]:
            above = above.drop("kid")
    return above.select("tree", "kid.hash", "kid.item", "path", *handed)


def manifest(docs: DataFrame, columns: Sequence[str], id: str = "doc_id", group: str = "source",
             received: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, group, leaf, subroot, root, path, folded_root, verified.

    The leaf covers ``columns``. ``received`` gives the values of some columns as another copy of the
    data holds them; ``folded_root`` is the root those values lead to, and ``verified`` says whether it is the root.
    """
    copy = [(received or {}).get(c, F.col(c)) for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # keeps the order of groups, NULL first
    rows = written(docs.select(tree.alias("tree"), F.col(id).cast("long").alias("id"), leaf_hash([F.col(c) for c in columns]).alias("leaf"),
                               leaf_hash(copy).alias("received")), "manifest/leaves")
    leaves = _placed(rows).select("tree", "place", "total", F.col("leaf").alias("hash"), F.struct("id", "received").alias("item"))
    stages, subroots = _climbed(written(leaves, "manifest/places"))

    groups = numbered(subroots, "tree")
    top_stages, top = _climbed(groups.select(
        F.lit("").alias("tree"), "place", F.lit(subroots.count()).alias("total"), "hash", F.struct("tree").alias("item")))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    tops = _with_siblings(top_stages, top.select("tree", F.col("hash").alias("root"), no_path.alias("path")))
    found = _with_siblings(stages, tops.select("item.tree", "path", "root", F.col("hash").alias("subroot")))

    folded = F.aggregate("path", F.col("item.received"), lambda node, by: F.sha2(F.concat(by["before"], node, by["after"]), 256))
    return found.select(
        F.col("item.id").alias(id), F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(group),
        F.col("hash").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs for all documents, checked against a copy that lost the line breaks of about half of them."""
    lossy = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = manifest(read(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                     received={"text": F.when(lossy, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))})
    siblings = F.array_join(F.transform("path", lambda by: F.concat(by["before"], by["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
