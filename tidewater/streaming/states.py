"""Stored aggregate states of a stream, folded so that their files stay few.

Every micro-batch stores its partial states in one of a fixed number of folders, taken in
turn.  From time to time the states since the last fold are merged with the folded ones into
a second folder, and the two change places.  A one-row manifest, written last, names the
newest batch and the folder that holds the folded states, so a stop at any point leaves the
view as it was before or after a batch, and a batch that is run again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "last long, folded long, side int"


class StoredStates:
    """Partial states with columns ``schema`` below ``folder``; ``fold`` merges those of equal keys.

    ``every`` batches are folded at a time.  Replaced states stay for as many batches more, so a
    reader has that long to finish.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, fold: Callable[[DataFrame], DataFrame], every: int = 8):
        self.spark, self.folder, self.schema, self.fold, self.every = spark, folder.rstrip("/"), schema, fold, every

    def manifest(self) -> tuple[int, int, int]:
        """Newest batch, newest folded batch and the folder of the folded states."""
        try:
            newest = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifests").orderBy(F.desc("last")).first()
        except AnalysisException:
            newest = None
        return (newest.last, newest.folded, newest.side) if newest else (-1, -1, 0)

    def since(self, folded: int, side: int, last: int) -> DataFrame:
        """States folded up to a batch, and those of the batches from there to ``last``."""
        stored, names = self.schema + ", batch_id long", StructType.fromDDL(self.schema).names
        paths = [f"{self.folder}/recent/{b % (2 * self.every)}" for b in range(folded + 1, last + 1)]
        recent = self.spark.read.schema(stored).parquet(*paths) if paths else self.spark.createDataFrame([], stored)
        if folded < 0:
            return recent.select(*names)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/folded/{side}").unionByName(recent.select(*names))

    def add(self, states: DataFrame, batch_id: int) -> None:
        """Store the states of a micro-batch; does nothing if they are stored already."""
        last, folded, side = self.manifest()
        if batch_id <= last:
            return
        states.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.folder}/recent/{batch_id % (2 * self.every)}")
        if batch_id - folded >= self.every:
            self.fold(self.since(folded, side, batch_id)).write.mode("overwrite").parquet(f"{self.folder}/folded/{1 - side}")
            folded, side = batch_id, 1 - side
        now = self.spark.createDataFrame([(batch_id, folded, side)], MANIFEST).coalesce(1)
        now.write.mode("overwrite").parquet(f"{self.folder}/manifests/turn={batch_id % 2}")

    def read(self) -> DataFrame:
        """Current states, one row for each key."""
        last, folded, side = self.manifest()
        return self.fold(self.since(folded, side, last))
