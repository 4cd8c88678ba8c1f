"""Micro-batch state kept in tables, for exactly-once ``foreachBatch`` jobs.

Each micro-batch writes its rows to ``<path>/batch_id=<n>``, replacing any
earlier attempt of the same batch, and reads only batches before its own.
A batch replayed after a failure therefore sees the same state and rewrites
the same rows, and the query's checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from engagekit.sources.store import is_folder, path_exists


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Rows written by batches numbered below ``before`` (all when None)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows written by batch ``batch_id`` alone."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def table_stream(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table that is a folder of files or a single file.

    File streams watch folders, so a single file is found by name in the folder it lies in."""
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
