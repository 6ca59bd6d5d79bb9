"""Merge-on-read storage for keyed state, where each batch writes only its changes."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField

from chainloom.sources.journal import Journal, Record
from chainloom.sources.tables import PartitionedTable

LAYERS_PER_MERGE = 8


class MergeOnReadTable:
    """A table where each batch appends a delta layer and ``fold`` merges the layers on read.

    A batch's keys are spread across a hash-partitioned table, so merging on write would rewrite
    nearly all of it each time. This table uses tiered compaction instead: once a level has
    ``LAYERS_PER_MERGE`` layers, they are compacted into one layer at the next level. Write and read
    amplification therefore grow only logarithmically. A layer becomes visible once it is committed
    to the journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str],
    ) -> None:
        slot_field = StructField("slot", IntegerType())
        self._slots = PartitionedTable(
            spark, f"{path}/layers", slot_field, col("slot"), cluster_by
        )
        self._commits = Journal(spark, f"{path}/commits")
        self._fold = fold

    @property
    def revision(self) -> int:
        """The revision of the last committed batch, or -1 if there is none."""
        return self._state()["revision"]

    def add(self, df: DataFrame, revision: int | None = None) -> None:
        """Append ``df`` as a new layer and compact if needed.

        ``revision`` defaults to the next one. Revisions at or below the current one are skipped.
        """
        state = self._state()
        revision = state["revision"] + 1 if revision is None else revision
        if revision <= state["revision"]:
            return
        layers = self._commit(df, state["layers"], 0, revision)
        while (
            len(
                level_slots := [
                    slot for slot, level in layers if level == layers[-1][1]
                ]
            )
            >= LAYERS_PER_MERGE
        ):
            compacted_df = self._fold(self._read(level_slots))
            retained_layers = [layer for layer in layers if layer[0] not in level_slots]
            layers = self._commit(
                compacted_df, retained_layers, layers[-1][1] + 1, revision
            )

    def layers(self) -> DataFrame:
        """Read all live layers unmerged, so that callers can filter by key before merging."""
        return self._read([slot for slot, _ in self._state()["layers"]])

    def read(self) -> DataFrame:
        """Merge all live layers and return the current state."""
        return self._fold(self.layers())

    def _state(self) -> Record:
        """Return the current revision and each live layer's slot and compaction level."""
        return self._commits.latest() or {"revision": -1, "layers": []}

    def _read(self, slots: Sequence[int]) -> DataFrame:
        return self._slots.read_partitions(slots).drop("slot")

    def _commit(
        self, df: DataFrame, retained_layers: list, level: int, revision: int
    ) -> list:
        # The files of a layer superseded by compaction are only deleted when its slot is reused.
        live_slots = {slot for slot, _ in self._state()["layers"]}
        slot = next(slot for slot in count() if slot not in live_slots)
        self._slots.replace_only(df.withColumn("slot", lit(slot)), [slot])
        layers = [*retained_layers, [slot, level]]
        self._commits.append({"revision": revision, "layers": layers})
        return layers
