"""Tables that outlive an application: versions in a folder that the caller names.

A commit writes its tables to new folders first and then creates one small numbered
file that lists them.  Readers follow the newest such file, so they see all tables of a
commit or none, and an application that breaks off leaves the stored tables as they
were.  Creating the file fails when another application took the number meanwhile.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from placewise.sources import files


class Store:
    """Named tables in a shared folder, replaced together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _newest(self) -> tuple[int, dict[str, str]]:
        """Number of the last commit file, and the tables of the last complete one."""
        numbers = sorted((int(n) for n in files.child_names(self.spark, f"{self.folder}/commits") if n.isdigit()), reverse=True)
        for number in numbers:
            if listed := files.read_text(self.spark, f"{self.folder}/commits/{number}"):
                return numbers[0], json.loads(listed)
        return (numbers[0] if numbers else 0), {}

    def read(self, table: str) -> DataFrame | None:
        """The stored table, or ``None`` before its first commit."""
        path = self._newest()[1].get(table)
        return None if path is None else self.spark.read.parquet(f"{self.folder}/{path}")

    def commit(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace ``tables`` at once; others stay.  They may be computed from the stored ones."""
        number, listed = self._newest()
        version = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.option("compression", "zstd").parquet(f"{self.folder}/{version}/{name}")
            listed[name] = f"{version}/{name}"
        files.create_text(self.spark, f"{self.folder}/commits/{number + 1}", json.dumps(listed))
