"""Where jobs write: run folders, layered gold tables and versioned tables.

Plain Parquet has no MERGE, so tables that change by key (the score cache)
are kept as numbered versions: a run reads the newest committed version and
writes the next one, never overwriting what it reads. Job outputs live under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/engagekit/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def namespace(layer: str, env: str) -> str:
    """Schema name of a layer: the layer itself in prod, ``{layer}_{env}`` elsewhere."""
    return layer if env == "prod" else f"{layer}_{env}"


def write_layer(df: DataFrame, root: str, layer: str, name: str, env: str = "prod") -> str:
    """Replace table ``name`` of ``layer`` in full; returns its path."""
    path = f"{root}/{namespace(layer, env)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


_VERSION = re.compile(r"^v(\d{8})$")


class VersionedTable:
    """A table stored as numbered, immutable versions under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def latest(self) -> DataFrame | None:
        """The newest committed version, or None when the table has none."""
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.schema(self.schema).parquet(self.version_path(versions[-1]))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def write_next(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version
