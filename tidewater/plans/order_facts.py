"""A warehouse table with one current row for each order, grown load by load.

A load is any part of the amount and item logs: rows may come late, again, or before rows that
precede them.  The stored facts are aggregate states, so a load is merged by folding its own
states into those of the same orders, and the result does not depend on how rows were dealt into
loads.  What makes loading a row twice harmless is a second, narrow table of the log rows seen so
far; it is kept by the day of the row, so a load is only compared with its own days.

Only the days a load touches are written anew, always into a new folder.  A manifest, written
last, names the current folder of every day.  A stop at any point therefore leaves the table as
it was, and the load can simply be run again.  Nothing is deleted: folders that no manifest in
use names may go when their last reader is done.  One load is merged at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.scalars import utc_date
from tidewater.operators.common import bounded_broadcast, distinct_deliveries
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.layouts import sorted_for_write

FACTS = ("order_id long, first_ts timestamp, last_ts timestamp, latest struct<seq:long,amount:double>, "
         "items long, item_ids array<long>, day date")
SEEN = "is_item boolean, seq long, day date"
MANIFEST = "part string, day date, load string"


def folded(states: DataFrame) -> DataFrame:
    """One state for each order; the amount logged last counts."""
    return states.groupBy("order_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("latest").alias("latest"), F.sum("items").alias("items"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")).withColumn("day", utc_date("first_ts"))


class OrderFacts:
    """The fact table below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def manifest(self) -> tuple[int, dict[tuple[str, dt.date], str]]:
        """Number of the newest manifest, and the current folder of each day: one entry for each day and part."""
        try:
            stored = self.spark.read.schema(MANIFEST + ", number long").parquet(f"{self.folder}/manifests")
            number = stored.agg(F.max("number")).first()[0]
        except AnalysisException:
            number = None
        if number is None:
            return 0, {}
        return number, {(r.part, r.day): r.load for r in stored.where(F.col("number") == number).collect()}

    def stored(self, part: str, schema: str, current: dict, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Current rows of a part of the table, of all days or only some."""
        wanted = {day for p, day in current if p == part} & set(days) if days is not None else {day for p, day in current if p == part}
        paths = [f"{self.folder}/{part}/load={current[part, day]}/day={day}" for day in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/{part}").parquet(*paths).select(*StructType.fromDDL(schema).names)

    def merge(self, amounts: DataFrame, items: DataFrame) -> None:
        """Merge a load of ``order_logs`` and ``item_logs`` rows; rows with an equal ``seq`` in one log are copies."""
        ensure_checkpoint_dir(self.spark)
        number, current = self.manifest()
        rows = (amounts.select(F.lit(False).alias("is_item"), "seq", "order_id", "ts", "amount").unionByName(
            items.select(F.lit(True).alias("is_item"), "seq", "order_id", "ts", "item_id"), allowMissingColumns=True).withColumn("day", utc_date("ts")))
        days = {r.day for r in rows.select("day").distinct().collect()}
        known = self.stored("seen", SEEN, current, days)
        fresh = distinct_deliveries(rows, ["is_item", "seq"]).join(known, ["is_item", "seq"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return
        changes = fresh.groupBy("order_id").agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max(F.when(~F.col("is_item"), F.struct("seq", "amount"))).alias("latest"),
            F.count_if("is_item").alias("items"), F.collect_set("item_id").alias("item_ids")).checkpoint()
        # A changed order leaves the day it was stored under if an earlier row came.
        facts = self.stored("facts", FACTS, current)
        moved = facts.select("order_id", F.col("day").alias("old_day"), F.col("first_ts").alias("old_ts")).join(
            bounded_broadcast(changes.select("order_id", "first_ts")), "order_id", "right").select("old_day", F.least("first_ts", "old_ts").alias("ts"))
        touched = {r.day for r in moved.select(F.explode(F.array("old_day", utc_date("ts"))).alias("day")).where("day is not null").distinct().collect()}
        load = uuid.uuid4().hex
        self._write("facts", folded(self.stored("facts", FACTS, current, touched).drop("day").unionByName(changes)), "order_id", load)
        new_days = {r.day for r in fresh.select("day").distinct().collect()}
        self._write("seen", self.stored("seen", SEEN, current, new_days).unionByName(fresh.select("is_item", "seq", "day")), "seq", load)
        # A day that all of its orders have left has no folder any more.
        kept = {r.day for r in self.spark.read.schema(FACTS).parquet(f"{self.folder}/facts/load={load}").select("day").distinct().collect()}
        now = {k: v for k, v in current.items() if k[0] == "seen" or k[1] not in touched}
        now |= {("facts", day): load for day in kept} | {("seen", day): load for day in new_days}
        entries = self.spark.createDataFrame([(part, day, at) for (part, day), at in now.items()], MANIFEST)
        entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/manifests/number={number + 1}")

    def _write(self, part: str, rows: DataFrame, sort: str, load: str) -> None:
        sorted_for_write(rows, ["day"], [sort]).write.partitionBy("day").parquet(f"{self.folder}/{part}/load={load}")

    def read(self) -> DataFrame:
        """One row for each order, with the day of its first row, its latest amount and its items."""
        return self.stored("facts", FACTS, self.manifest()[1]).select(
            "order_id", F.col("day").alias("order_day"), "last_ts", F.col("latest.amount").alias("amount"), "items", "item_ids")
