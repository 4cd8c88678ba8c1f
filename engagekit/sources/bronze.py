"""The bronze event log as read-only base tables plus appended load folders.

Loads never rewrite existing files: each load writes one new folder
(partitioned by platform and entity type, so staging views prune to their
slice), and the log is the union of the base tables and every load folder.
A job can therefore extend a shared log without touching it, by pointing its
appends at a folder of its own. Where rows must go for good, the folders that
hold them get newer copies, which are then read in their place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.store import list_children, path_exists
from engagekit.sources.tables import BRONZE_SCHEMA

BRONZE_COLUMNS = ["event_id", "platform", "username", "entity_type", "raw_payload", "ingested_at"]


class BronzeLog:
    def __init__(self, spark: SparkSession, base_paths: Sequence[str], loads_path: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.loads_path = loads_path.rstrip("/")

    def _parts(self) -> dict[str, str]:
        """The folder of each base table (``base-<n>``) and load; ``load=<name>+<n>`` is the n-th newer copy of one."""
        parts = {f"base-{n}": (0, path) for n, path in enumerate(self.base_paths)}
        for folder in list_children(self.spark, self.loads_path):
            if folder.startswith("load="):
                name, _, copy = folder.removeprefix("load=").partition("+")
                path = f"{self.loads_path}/{folder}"
                # A copy counts once it is complete.
                if int(copy or 0) >= parts.get(name, (0,))[0] and (not copy or path_exists(self.spark, f"{path}/_SUCCESS")):
                    parts[name] = (int(copy or 0), path)
        return {name: path for name, (_, path) in sorted(parts.items())}

    def read_load(self, load_dir: str) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(load_dir).select(*BRONZE_COLUMNS)

    def _read_parts(self) -> DataFrame:
        """Every event with the ``load`` folder it lies in; base tables have their path there."""
        out = self.spark.createDataFrame([], f"{BRONZE_SCHEMA}, load string")
        parts = self._parts().values()
        for path in parts:
            if path in self.base_paths:
                out = out.unionByName(self.read_load(path).withColumn("load", F.lit(path)))
        loads = [path for path in parts if path not in self.base_paths]
        if loads:  # one scan over all of them; ``load`` is a partition column
            out = out.unionByName(self.spark.read.schema(f"{BRONZE_SCHEMA}, load string").option("basePath", self.loads_path)
                                  .parquet(*loads).select(*BRONZE_COLUMNS, "load"))
        return out

    def read(self) -> DataFrame:
        """Every event: base tables and all committed loads."""
        return self._read_parts().select(*BRONZE_COLUMNS)

    def rewrite_without(self, events: DataFrame) -> list[str]:
        """Drop all rows of ``events`` (event_id) by new copies of the parts that hold any; returns the replaced folders."""
        held = {r["load"] for r in self._read_parts().join(events, "event_id", "left_semi").select("load").distinct().collect()}
        replaced = []
        for name, path in self._parts().items():
            folder = path.rpartition("/")[2].removeprefix("load=")
            if path in held or folder in held:
                copy = int(folder.partition("+")[2] or 0) + 1 if path not in self.base_paths else 1
                self.read_load(path).join(events, "event_id", "left_anti").write.mode("overwrite").partitionBy(
                    "platform", "entity_type").parquet(f"{self.loads_path}/load={name}+{copy}")
                replaced.append(path)
        return replaced

    def append(self, rows: DataFrame, label: str | None = None) -> tuple[str, int]:
        """Write ``rows`` as a new load folder; returns (folder, rows written)."""
        name = label or f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        load_dir = f"{self.loads_path}/load={name}"
        obs = Observation("bronze_load")
        observed = rows.select(*BRONZE_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").partitionBy("platform", "entity_type").parquet(load_dir)
        return load_dir, int(obs.get.get("rows", 0))
