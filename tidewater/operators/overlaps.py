"""Members of groups and the other members whose groups overlap most with theirs.

Two members overlap by the groups that hold both, divided by the groups that hold either.
Members of small groups are paired within them.  A large group would make too many pairs, and
is not paired: its members are gathered by the large groups they are in.  Of all members in
the same large groups, those in the fewest groups overlap most with any outsider, so a few
leaders stand for all of them, and the result stays exact.  Members that share both kinds
of groups are found in a small one and counted in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

LARGE = 200


def closest_members(rows: DataFrame, group: str, member: str, best: int, large: int = LARGE) -> DataFrame:
    """The ``best`` closest others of each ``member``: ``member, rank, other, together, similarity``.

    Ties go to the smaller other.  Groups of more than ``large`` members count as large; the
    limit decides how their members are found, never what is found.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    held = rows.select(F.col(group).alias("g"), F.col(member).alias("m")).where("g is not null and m is not null").distinct().checkpoint()
    sizes = held.groupBy("m").agg(F.count("*").alias("n"))
    crowded = held.groupBy("g").agg(F.count("*").alias("size")).where(F.col("size") > large).select("g").checkpoint()
    small = held.join(crowded, "g", "left_anti")
    pairs = (small.join(small.select("g", F.col("m").alias("o")), "g").where("m < o").groupBy("m", "o").agg(F.count("*").alias("together")))
    if not crowded.isEmpty():
        crowds = held.join(crowded, "g", "left_semi").groupBy("m").agg(F.sort_array(F.collect_set("g")).alias("crowds")).checkpoint()
        of_other = crowds.select(F.col("m").alias("o"), F.col("crowds").alias("other_crowds"))
        shared = F.coalesce(F.size(F.array_intersect("crowds", "other_crowds")), F.lit(0))
        both = F.col("crowds").isNotNull() & F.col("other_crowds").isNotNull()
        pairs = (pairs.join(crowds, "m", "left").join(of_other, "o", "left")
                 .select("m", "o", (F.col("together") + F.when(both, shared).otherwise(0)).alias("together")))
        led = leaders(crowds.join(sizes, "m"), best).select(F.least("m", "o").alias("m"), F.greatest("m", "o").alias("o"), "together")
        # A pair found both ways has its full count from the small groups.
        pairs = pairs.unionByName(led).groupBy("m", "o").agg(F.max("together").alias("together"))
    both_ways = pairs.select(F.explode(F.array(F.struct("m", "o"), F.struct(F.col("o").alias("m"), F.col("m").alias("o")))).alias("p"), "together").select("p.*", "together")
    similarity = F.col("together") / (F.col("n") + F.col("other_n") - F.col("together"))
    ranked = both_ways.join(sizes, "m").join(sizes.select(F.col("m").alias("o"), F.col("n").alias("other_n")), "o").withColumn("similarity", similarity)
    order = Window.partitionBy("m").orderBy(F.desc("similarity"), "o")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        F.col("m").alias("member"), "rank", F.col("o").alias("other"), "together", "similarity")


def leaders(crowds: DataFrame, best: int) -> DataFrame:
    """Each member ``m`` with the likeliest others ``o`` from every set of large groups that meets its own."""
    first = Window.partitionBy("crowds").orderBy("n", "m")
    # One more than asked for, since a member may be among its own leaders.
    chosen = (crowds.withColumn("place", F.row_number().over(first)).where(F.col("place") <= best + 1)
              .groupBy("crowds").agg(F.collect_list("m").alias("leaders")).checkpoint())
    sets = chosen.select("crowds", F.explode("crowds").alias("g"))
    meet = (sets.join(sets.select("g", F.col("crowds").alias("other_crowds")), "g").select("crowds", "other_crowds").distinct()
            .join(chosen.select(F.col("crowds").alias("other_crowds"), "leaders"), "other_crowds")
            .select("crowds", F.explode("leaders").alias("o"), F.size(F.array_intersect("crowds", "other_crowds")).cast("long").alias("together")))
    return crowds.select("m", "crowds").join(meet, "crowds").where("m <> o").select("m", "o", "together")
