"""Exact duplicates by merging sorted runs of text digests up a tree.

Every input partition becomes a run: the SHA-256 digests of its texts in rising
order, each with the row that stays and the number of rows. Partitions then swap
runs in rounds; a round brings ``2 ** FAN_IN_BITS`` neighbouring runs together, spread
over the cluster by digest, and merges equal digests into one entry. However many
copies a text has, no task ever gets more than that many entries of it.

Defined results: texts are equal when all their bytes are; a NULL text counts as
empty; of copies with the same id the first stored one stays, so exactly one row of
each group is kept; rows without an id stay only where no copy has one; texts of any
length are hashed whole; an empty table gives an empty result. Columns other than id
and text are never read, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.tables import read, written

#: A round merges up to 2 ** FAN_IN_BITS runs into one.
FAN_IN_BITS = 5


def _neighbours_merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted entries with equal (run, digest) as one: the first one's row, and the sum of ``copies``."""
    open_entry = None  # the last digest may go on in the next batch
    for batch in batches:
        if open_entry is not None:
            batch = pa.Table.from_batches([open_entry, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        differs = [pc.not_equal(batch[c].slice(1), batch[c].slice(0, len(batch) - 1)) for c in ("run", "digest")]
        firsts = np.concatenate([[0], np.flatnonzero(pc.or_(*differs).to_numpy(zero_copy_only=False)) + 1])
        copies = np.add.reduceat(batch["copies"].to_numpy(), firsts)
        merged = batch.take(pa.array(firsts))
        at = batch.schema.get_field_index("copies")
        merged = merged.set_column(at, batch.schema.field(at), pa.array(copies, pa.int64()))
        open_entry = merged.slice(len(merged) - 1)
        yield merged.slice(0, len(merged) - 1)
    if open_entry is not None:
        yield open_entry


def _merged(runs: DataFrame, order: list[Column]) -> DataFrame:
    """One entry per run and digest that lie in the same partition."""
    return runs.sortWithinPartitions("run", "digest", *order).mapInArrow(_neighbours_merged, runs.schema)


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest",
                 normalised: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, digest (binary).

    ``keep`` says whether the ``smallest`` or the ``largest`` id of equal texts stays, and
    ``normalised`` what texts are compared by.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    whole = F.coalesce(normalised(F.col(text)), F.lit(""))
    rows = written(docs.select(
        F.col(id).alias("id"), F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.spark_partition_id().cast("long").alias("run"), F.monotonically_increasing_id().alias("row")), "exact_copies/rows")
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = [by_id, F.col("row").asc()]

    runs = _merged(rows.withColumn("copies", F.lit(1).cast("long")), order)
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)).repartition("run", "digest")
        runs = _merged(runs, order)
        left = (left - 1 >> FAN_IN_BITS) + 1
    groups = written(runs.filter("copies > 1").select(
        "digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), "copies"), "exact_copies/groups")

    # Back to the rows run by run, so that a text with very many copies is spread over its runs.
    found = rows.select("run", "digest").distinct().join(groups, "digest")
    return rows.join(found, ["run", "digest"], "left").select(
        F.col("id").alias(id), F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place, the one with the largest doc_id."""
    found = exact_copies(read(spark, tables_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
