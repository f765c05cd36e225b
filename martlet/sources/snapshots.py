"""Which folders make up a table, changed in one step.

Data is written into new folders beside the old ones. A table changes when a small
file that names its folders appears, and that happens last and at once. A writer that
stops before leaves everything as it was, and a reader sees either the old folders or
the new ones. Folders that are no longer named stay until the lake's own retention
removes them; ``unused`` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from martlet.session import add_text_file, list_dir_names, read_text_file


@dataclass(frozen=True)
class Snapshots:
    """The snapshots of a table (or of a set of tables) kept under ``path``."""

    path: str

    @property
    def _log(self) -> str:
        return f"{self.path.rstrip('/')}/_snapshots"

    def new_folder(self) -> str:
        return f"{self.path.rstrip('/')}/data-{uuid.uuid4().hex}"

    def numbers(self, spark: SparkSession) -> list[int]:
        """The snapshots in the order in which they were made."""
        return sorted(int(name[:-5]) for name in list_dir_names(spark, self._log) if name.endswith(".json") and name[0] != ".")

    def folders(self, spark: SparkSession, number: int | None = None) -> dict[str, str]:
        """The folders by name of a snapshot, the newest by default; empty if there is none yet."""
        made = self.numbers(spark)
        if not made:
            return {}
        return json.loads(read_text_file(spark, f"{self._log}/{number or made[-1]:012d}.json"))

    def switch(self, spark: SparkSession, folders: Mapping[str, str], after: int | None = None) -> int:
        """Make ``folders`` the table's content. Fails if another writer made a snapshot meanwhile.

        ``after`` is the snapshot that ``folders`` were made from (0 if there was none), by default the newest.
        """
        number = ((self.numbers(spark) or [0])[-1] if after is None else after) + 1
        add_text_file(spark, f"{self._log}/{number:012d}.json", json.dumps(dict(folders)))
        return number

    def unused(self, spark: SparkSession, keep: int = 2) -> list[str]:
        """Data folders that none of the newest ``keep`` snapshots names."""
        named = {f for n in self.numbers(spark)[-keep:] for f in self.folders(spark, n).values()}
        root = self.path.rstrip("/")
        present = [f"{root}/{name}" for name in list_dir_names(spark, root) if name.startswith("data-")]
        return [p for p in present if not any(f == p or f.startswith(f"{p}/") for f in named)]
