"""Reading tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.store import new_run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, stored as Parquet in the shared folder and read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{job}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized_for_join(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` computed once; marked for broadcast only when it has at most ``max_rows`` rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
