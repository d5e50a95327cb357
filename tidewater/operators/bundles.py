"""Consecutive bundles of rows, each closed by a rule that looks back at the bundle's first row.

Where one bundle ends depends on where it began, so bundles seem to need one walk over all
rows of a key.  They do not: every row can tell how long a bundle would be if it began there,
from the few rows after it.  Rows are cut into chunks; a chunk is entered with at most
``most - 1`` rows left over from an open bundle, so a short list says how many rows each
possible entry leaves over for the next chunk.  Chaining these lists gives the real entry of
every chunk, and then all chunks find their bundles at once.  A hot key is spread over as many
tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import running_totals
from tidewater.session import ensure_checkpoint_dir, python_partitions

CHUNK_ROWS = 2000
# Chunks whose entries are chained in one task.
CHAINED_PLACES = 1000


def bundles(rows: DataFrame, keys: Sequence[str], order: str, most: int, ends: Callable[[Column, Column], Column],
            result: Callable[[Column, Column], Sequence[Column]], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Cut each key's rows, in ascending ``order``, into bundles of at most ``most`` rows.

    ``ends(first, row)`` tells whether ``row`` no longer fits a bundle that ``first`` opened; it
    then opens the next one.  Both are structs of the row's columns.  ``result(bundle, next)``
    makes the output columns from the array of a bundle's rows and the row that did not fit
    (NULL after a full bundle and at the end).  ``order`` is unique within a key.  Returns the
    keys, ``start`` (the number of the key's rows before the bundle) and these columns.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys, fields = list(keys), F.struct(*rows.columns)
    numbered = running_totals(rows, keys, order).withColumn("_at", F.col("row_number") - 1)
    own = F.floor(F.col("_at") / chunk_rows)
    # The first rows of a chunk also end the bundles of the chunk before it.
    shared = (own > 0) & (F.col("_at") % chunk_rows < most - 1)
    dealt = numbered.withColumn("_chunk", F.explode(F.when(shared, F.array(own, own - 1)).otherwise(F.array(own))))
    # A fixed number of partitions, as rows here cost more time than their bytes suggest.
    dealt = dealt.select(*keys, "_chunk", "_at", fields.alias("_row")).repartition(python_partitions(rows.sparkSession), *keys, "_chunk")
    in_order = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    # Much faster than a list gathered over a moving frame, which starts anew at every row.
    ahead = F.array("_row", *[F.lead("_row", i).over(in_order) for i in range(1, most)])
    seen = dealt.withColumn("_rows", F.array_compact(ahead)).where(own == F.col("_chunk"))
    late = F.array_position(F.transform(F.slice("_rows", 2, most), lambda r: F.coalesce(ends(F.col("_rows")[0], r), F.lit(False))), True)
    seen = seen.withColumn("_size", F.when(late > 0, late).otherwise(F.size("_rows")).cast("int"))
    outcome = F.struct(*result(F.slice("_rows", F.lit(1), F.col("_size")), F.get("_rows", F.col("_size"))))
    held = (seen.select(*keys, "_chunk", F.struct("_at", "_size", outcome.alias("out")).alias("row"))
            .groupBy(*keys, "_chunk").agg(F.sort_array(F.collect_list("row")).alias("held"))).checkpoint()

    def walk(left: Column, row: Column) -> Column:
        return F.when(left == 0, row["_size"] - 1).otherwise(left - 1)

    # Only full chunks can have one after them.
    leaves = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda entry: F.aggregate("held", entry, walk))
    maps = held.select(*keys, F.col("_chunk").alias("place"), F.when(F.size("held") == chunk_rows, leaves).alias("leaves"))
    entered = chained(maps.where("place > 0 or leaves is not null"), keys)
    placed = held.join(entered.withColumnRenamed("place", "_chunk"), [*keys, "_chunk"], "left")
    start = F.struct(F.coalesce("entry", F.lit(0)).alias("left"), F.slice("held", 1, 0).alias("found"))
    opened = F.aggregate("held", start, lambda a, row: F.struct(
        walk(a["left"], row).alias("left"), F.when(a["left"] == 0, F.concat(a["found"], F.array(row))).otherwise(a["found"]).alias("found")))["found"]
    return placed.select(*keys, F.explode(opened).alias("row")).select(*keys, F.col("row._at").alias("start"), "row.out.*")


def chained(maps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``place, entry`` per key: what reaches each place if the first is entered with 0.

    ``maps`` has ``place`` (from 0, without gaps) and ``leaves``: what a place passes on for each
    possible entry.  Places are chained ``CHAINED_PLACES`` at a time, and then these groups, so
    no task holds all places of a key.
    """
    last = maps.agg(F.max("place")).first()[0] or 0
    grouped = (maps.groupBy(*keys, F.floor(F.col("place") / CHAINED_PLACES).alias("group"))
               .agg(F.sort_array(F.collect_list(F.struct("place", "leaves"))).alias("places")))

    def onward(entry: Column, place: Column) -> Column:
        return F.get(place["leaves"], entry)

    if last >= CHAINED_PLACES:
        entries = F.sequence(F.lit(0), F.size(F.col("places")[0]["leaves"]) - 1)
        whole = F.when(F.col("places")[0]["leaves"].isNotNull(), F.transform(entries, lambda e: F.aggregate("places", e, onward)))
        above = chained(grouped.select(*keys, F.col("group").alias("place"), whole.alias("leaves")), keys)
        grouped = grouped.join(above.withColumnRenamed("place", "group"), [*keys, "group"])
    else:
        grouped = grouped.withColumn("entry", F.lit(0))
    reached = F.aggregate("places", F.array("entry"), lambda found, place: F.concat(found, F.array(onward(F.element_at(found, -1), place))))
    return (grouped.select(*keys, F.explode(F.arrays_zip("places", F.slice(reached, F.lit(1), F.size("places")).alias("entries"))).alias("p"))
            .select(*keys, "p.places.place", F.col("p.entries").alias("entry")))
