"""Tables stored in parts, of which a change replaces only those it touches.

Every change writes a numbered folder with the new rows of the parts it names. A part's
rows are those of the newest change that names it; a part can become empty that way. No
stored file is ever changed, so readers of an earlier state aren't disturbed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from engagekit.sources.store import list_children, path_exists


class PartedTable:
    """The table under ``path``, with a string column ``part`` that says where a row is stored."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def changes(self) -> list[str]:
        """Folders of all complete changes, oldest first."""
        return [f"{self.path}/{name}" for name in sorted(list_children(self.spark, self.path))
                if path_exists(self.spark, f"{self.path}/{name}/parts/_SUCCESS")]

    def folders(self) -> dict[str, str | None]:
        """Where each part's rows lie; None for parts without rows."""
        found = {}
        for change in self.changes():
            filled = set(list_children(self.spark, f"{change}/rows"))
            for row in self.spark.read.text(f"{change}/parts").collect():
                found[row.value] = f"{change}/rows/part={row.value}" if f"part={row.value}" in filled else None
        return found

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of ``parts``, or of the whole table."""
        folders = [f for part, f in self.folders().items() if f and (parts is None or part in parts)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, parts: Collection[str] | None = None) -> None:
        """Let ``rows``, which have a ``part`` column, take the place of everything in ``parts``, by default in those they fill."""
        change = f"{self.path}/{len(list_children(self.spark, self.path)) + 1:08d}"
        # Small parts get one file, and Spark splits large ones.
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{change}/rows")
        if parts is None:
            filled = list_children(self.spark, f"{change}/rows")
            parts = [name.removeprefix("part=") for name in filled if name.startswith("part=")]
        self.spark.createDataFrame([(part,) for part in sorted(parts)], "value string").coalesce(1).write.text(f"{change}/parts")
