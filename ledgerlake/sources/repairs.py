"""A log of each feed's repairs, which subsequent runs must take into account.

A repair is *staged* once its folder contains the list of affected `files` and the corrected bronze `rows`. It is
*applied* once those rows are in bronze and silver has been truncated. The staged `rows` are then no longer needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import Feed
from ledgerlake.sources.folders import list_folder

STAGED, APPLIED = "staged", "applied"


@dataclass(frozen=True)
class RepairLog:
    spark: SparkSession
    checkpoints: str
    feed: Feed

    @property
    def _root(self) -> str:
        return f"{self.checkpoints}/repairs/{self.feed.name}"

    def folder(self, state: str, repair_id: int) -> str:
        """Return the folder whose existence marks that a repair has reached `state`. Repair IDs start at 0."""
        return f"{self._root}/{state}-{repair_id}"

    def count(self, state: str) -> int:
        return sum(
            name.startswith(state) for name in list_folder(self.spark, self._root)
        )

    def finished(self) -> int:
        """Return the number of applied repairs. Raise if one is incomplete, since no data may be loaded until then."""
        if (applied_count := self.count(APPLIED)) < self.count(STAGED):
            raise RuntimeError(
                f"A repair of the {self.feed.name} was interrupted. Run the repair again first"
            )
        return applied_count

    def files(self) -> DataFrame | None:
        """Return the repaired files in the format of `landing.find_reordered_files`, or None if there are none."""
        folders = [
            f"{self.folder(STAGED, repair_id)}/files"
            for repair_id in range(self.finished())
        ]
        return self.spark.read.parquet(*folders) if folders else None

    def silver_checkpoints(self) -> str:
        """Return the silver stream's checkpoint root. Each repair gets a new one, so the stream starts over."""
        return (
            self.folder(APPLIED, applied_count - 1)
            if (applied_count := self.finished())
            else self.checkpoints
        )
