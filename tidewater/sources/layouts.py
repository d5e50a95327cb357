"""Table layouts: append-only, clustered (partitioned and sorted) and sharded tables.

A clustered table is a Spark catalog table over Parquet files, partitioned by a
partition key and sorted within files by a sort key.  Keys are not unique on
insert.  Maintenance (compaction, deletes, updates, expiry) never edits files in
place: it writes the new content of the touched partitions to a new location and
then switches each partition to it in the catalog.  Readers see either the old
or the new partition, never a mix, and untouched partitions keep their files.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_primary_key(sort_by: Sequence[str], primary_key: Sequence[str] | None) -> None:
    """A primary key only indexes the sort order, so it must be a prefix of the sort key."""
    if primary_key is not None and list(primary_key) != list(sort_by)[: len(primary_key)]:
        raise ValueError(f"primary key {list(primary_key)} is not a prefix of sort key {list(sort_by)}")


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


# Partition folders cannot tell empty text from missing text.  Text of nothing but this mark, none
# included, is therefore stored with one more of it, and read with one less.
MARK = "~"


def _stored_value(value):
    return value + MARK if isinstance(value, str) and not value.strip(MARK) else value


def _stored(column: str) -> Column:
    return F.when(F.col(column).rlike(f"\\A{MARK}*\\z"), F.concat(column, F.lit(MARK))).otherwise(F.col(column)).alias(column)


def _restored(column: str) -> Column:
    """Made from the partition key alone, so filters on it still leave out whole partitions."""
    return F.when(F.col(column).rlike(f"\\A{MARK}+\\z"), F.substr(column, F.lit(2))).otherwise(F.col(column)).alias(column)


def sorted_for_write(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str],
                     files: int | None = None) -> DataFrame:
    """Range-partition rows on (partition key, sort key) and sort each task's rows.

    Range partitioning spreads a large partition value over many writer tasks, each
    writing a sorted run, instead of sending the whole partition to one task.
    """
    keys = [*partition_by, *sort_by]
    parts = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


class ClusteredTable:
    """A partitioned, sorted catalog table whose partitions are replaced by switching locations."""

    def __init__(self, spark: SparkSession, name: str, location: str, partition_by: Sequence[str],
                 sort_by: Sequence[str], primary_key: Sequence[str] | None = None):
        check_primary_key(sort_by, primary_key)
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.columns: list[str] = []

    def create(self, df: DataFrame) -> ClusteredTable:
        """Write the first inserts and register the table (external: dropping it keeps the files)."""
        self.columns = list(df.columns)
        (sorted_for_write(self._with(_stored, df), self.partition_by, self.sort_by).write.partitionBy(*self.partition_by)
         .option("path", f"{self.location}/base").saveAsTable(self.name))
        return self

    def append(self, df: DataFrame) -> None:
        """Insert more rows; existing files are not touched and keys may repeat."""
        (sorted_for_write(self._with(_stored, df.select(*self.columns)), self.partition_by, self.sort_by)
         .write.mode("append").partitionBy(*self.partition_by).saveAsTable(self.name))

    def read(self) -> DataFrame:
        """Raw rows as stored: every insert until a merge rule is applied."""
        return self._with(_restored, self.spark.table(self.name).select(*self.columns))

    def _with(self, change: Callable[[str], Column], df: DataFrame) -> DataFrame:
        """Apply ``change`` to the partition keys that are text."""
        texts = {c for c in self.partition_by if df.schema[c].dataType.typeName() == "string"}
        return df.select(*[change(c) if c in texts else c for c in df.columns])

    def partitions_where(self, predicate) -> list[tuple]:
        """Partition values holding at least one row that matches ``predicate``.

        One row per partition value reaches the driver, never data rows.
        """
        rows = self.read().where(F.coalesce(predicate, F.lit(False))).select(*self.partition_by).distinct().collect()
        return [tuple(r) for r in rows]

    def all_partitions(self) -> list[tuple]:
        return [tuple(r) for r in self.read().select(*self.partition_by).distinct().collect()]

    def rewrite(self, partitions: Sequence[tuple], transform: Callable[[DataFrame], DataFrame]) -> str:
        """Replace the content of ``partitions`` by ``transform`` of their rows.

        The new rows are written, sorted, to a new location; then each touched
        partition is switched to its new files (or dropped when it became empty).
        Returns the new location.
        """
        if not partitions:
            return ""
        new_rows = transform(self.read().where(self._in_partitions(partitions))).select(*self.columns)
        target = f"{self.location}/rewrite-{uuid.uuid4().hex}"
        # Each file also stores its exact partition values, so folders are matched to
        # partitions by value, never by parsing (possibly escaped) folder names.
        tagged = new_rows.withColumns({f"_pv_{c}": F.col(c) for c in self.partition_by})
        (sorted_for_write(self._with(_stored, tagged), self.partition_by, self.sort_by)
         .write.partitionBy(*self.partition_by).parquet(target))
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1)
        # an explicit schema lets a rewrite that emptied every partition be read as empty
        stored = self.spark.read.schema(tagged.schema).parquet(target)
        written = (stored.select(*[F.col(f"_pv_{c}").alias(c) for c in self.partition_by], folder.alias("_dir"))
                   .distinct().collect())
        # file paths come back as URIs; folder names must be decoded before use
        new_dirs = {tuple(r[c] for c in self.partition_by): unquote(r["_dir"]) for r in written}
        for part in partitions:
            spec = ", ".join(f"`{c}` = {_literal(_stored_value(v))}" for c, v in zip(self.partition_by, part))
            if part in new_dirs:
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({spec}) SET LOCATION '{new_dirs[part]}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return target

    def _in_partitions(self, partitions: Sequence[tuple]):
        """True for rows of the given partitions; the expression stays shallow however many there are."""
        if len(self.partition_by) == 1:
            column, values = F.col(self.partition_by[0]), [v for (v,) in partitions]
            listed = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
            return listed | column.isNull() if None in values else listed
        level = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(self.partition_by, part)]) for part in partitions]
        while len(level) > 1:
            level = [reduce(or_, level[i : i + 2]) for i in range(0, len(level), 2)]
        return level[0]

    def compact(self, merge: Callable[[DataFrame], DataFrame], partitions: Sequence[tuple] | None = None) -> None:
        """Apply a merge rule to some or all partitions (an explicit, repeatable maintenance job)."""
        self.rewrite(self.all_partitions() if partitions is None else partitions, merge)

    def delete_where(self, predicate) -> None:
        """Delete rows where ``predicate`` is true, rewriting only partitions that held such rows."""
        self.rewrite(self.partitions_where(predicate), lambda df: df.where(~F.coalesce(predicate, F.lit(False))))

    def update_where(self, predicate, assignments: dict) -> None:
        """Set columns where ``predicate`` is true, rewriting only the partitions touched."""
        def apply(df: DataFrame) -> DataFrame:
            hit = F.coalesce(predicate, F.lit(False))
            return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})
        self.rewrite(self.partitions_where(predicate), apply)

    def expire(self, expired, cold_location: str) -> None:
        """Move rows where ``expired`` is true to ``cold_location`` and drop them from the table.

        ``cold_location`` belongs to this expiry run (for example one folder per as-of
        date) and is overwritten, so rerunning after a failure between the two steps
        neither loses nor doubles rows.
        """
        hit = F.coalesce(expired, F.lit(False))
        self.read().where(hit).write.mode("overwrite").parquet(cold_location)
        self.delete_where(expired)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a Parquet table partitioned by ``partition_by``; duplicates are kept."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_sharded(df: DataFrame, root: str, key: str, shards: int) -> None:
    """Route every row to shard ``key mod shards``, each shard in its own folder."""
    df.withColumn("shard", F.pmod(F.col(key), F.lit(shards)).cast("int")) \
        .write.mode("append").partitionBy("shard").parquet(root)


def union_tables(spark: SparkSession, paths: Sequence[str], schema: str, base: str | None = None) -> DataFrame:
    """Read many same-schema tables (or shards) as one, keeping duplicates."""
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(*paths)
