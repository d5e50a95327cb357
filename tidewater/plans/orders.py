"""Two-stream jobs over ``order_logs`` (amounts, left) and ``item_logs`` (items, right)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import merges
from tidewater.operators.common import distinct_deliveries
from tidewater.operators.joins import (
    cogroup_window,
    default_unmatched,
    interval_join,
    semi_join_keys,
    session_join,
    window_join,
)
from tidewater.operators.overlaps import closest_members
from tidewater.operators.windows import sliding_sum
from tidewater.sources.tables import load

MINUTE = 60_000_000


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(load(spark, data_dir, "order_logs"))


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(load(spark, data_dir, "item_logs"))


def _pairs(joined: DataFrame, left_default: bool = False, right_default: bool = False) -> DataFrame:
    """(order_id, amount, item_id) of joined pairs, with 0 defaults where nothing matched."""
    order_id = F.coalesce("l_order_id", "r_order_id") if right_default else F.col("l_order_id")
    amount = default_unmatched("l_seq", "l_amount", 0.0) if right_default else F.col("l_amount")
    item_id = default_unmatched("r_seq", "r_item_id", 0) if left_default else F.col("r_item_id")
    return joined.select(order_id.alias("order_id"), amount.alias("amount"), item_id.cast("bigint").alias("item_id"))


def order_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount paired with each item of its order in the same five-minute window."""
    return _pairs(window_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE))


def order_window_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window join keeping unmatched amounts with item id 0."""
    j = window_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE, how="left")
    return _pairs(j, left_default=True)


def order_window_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window join keeping unmatched items with amount 0.0 and their own order id."""
    j = window_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE, how="right")
    return _pairs(j, right_default=True)


def order_sliding_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within ten-minute windows sliding every five minutes, once per shared window."""
    j = window_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 10 * MINUTE,
                    slide_us=5 * MINUTE)
    return j.select(F.col("l_order_id").alias("order_id"), F.col("l_amount").alias("amount"),
                    F.col("r_item_id").alias("item_id"), "window_start")


def order_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts paired with items logged from two minutes before to one minute after."""
    return _pairs(interval_join(amounts(spark, data_dir), items(spark, data_dir), "order_id",
                                -2 * MINUTE, MINUTE))


def order_interval_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval join keeping unmatched amounts with item id 0."""
    j = interval_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", -2 * MINUTE, MINUTE, how="left")
    return _pairs(j, left_default=True)


def _session_pairs(joined: DataFrame, left_default: bool) -> DataFrame:
    item_id = default_unmatched("r_seq", "r_item_id", 0) if left_default else F.col("r_item_id")
    return joined.select(F.col("l_order_id").alias("order_id"), F.col("l_amount").alias("amount"),
                         item_id.cast("bigint").alias("item_id"), "session_start", "session_end")


def order_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and items of an order sharing a five-minute-gap session of both streams."""
    j = session_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE)
    return _session_pairs(j, left_default=False)


def order_session_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session join keeping amounts whose session has no item, with item id 0."""
    j = session_join(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE, how="left")
    return _session_pairs(j, left_default=True)


def order_window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and five-minute window, the sorted amounts and item ids side by side."""
    return cogroup_window(amounts(spark, data_dir), items(spark, data_dir), "order_id", 5 * MINUTE,
                          "amount", "item_id").withColumnRenamed("item_ids", "item_ids")


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose order id appears anywhere in the amount log."""
    return semi_join_keys(items(spark, data_dir), load(spark, data_dir, "order_logs"), ["order_id"]) \
        .select("order_id", "item_id", "ts", "seq")


def order_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of amount time: amounts, how many find an item of their order in the same
    five-minute window, how many within two minutes before to one minute after, and how
    many only by the interval (pairs split by a window boundary)."""
    left, right = amounts(spark, data_dir), items(spark, data_dir)
    in_window = window_join(left, right, "order_id", 5 * MINUTE).select(F.col("l_seq").alias("seq")).distinct()
    in_interval = interval_join(left, right, "order_id", -2 * MINUTE, MINUTE) \
        .select(F.col("l_seq").alias("seq")).distinct()
    flagged = (left.join(in_window.withColumn("_w", F.lit(1)), "seq", "left")
               .join(in_interval.withColumn("_i", F.lit(1)), "seq", "left"))
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(60 * MINUTE)))
    return (flagged.groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("amounts"), F.count("_w").alias("window_matched"),
                 F.count("_i").alias("interval_matched"),
                 F.count(F.when(F.col("_i").isNotNull() & F.col("_w").isNull(), 1)).alias("interval_only")))


# --- SQL statements of what the jobs above return (DuckDB dialect) -------------------------

_SIDES = "l AS (SELECT DISTINCT * FROM order_logs), r AS (SELECT DISTINCT * FROM item_logs)"
_SAME_WINDOW = "epoch_us(l.ts) // 300000000 = epoch_us(r.ts) // 300000000"
_IN_INTERVAL = "epoch_us(r.ts) BETWEEN epoch_us(l.ts) - 120000000 AND epoch_us(l.ts) + 60000000"

WINDOW_PAIRS_SQL = f"""
WITH {_SIDES}
SELECT l.order_id, l.amount, r.item_id FROM l JOIN r ON l.order_id = r.order_id AND {_SAME_WINDOW}
"""

WINDOW_PAIRS_KEEPING_AMOUNTS_SQL = f"""
WITH {_SIDES}
SELECT l.order_id, l.amount, CASE WHEN r.seq IS NULL THEN 0 ELSE r.item_id END AS item_id
FROM l LEFT JOIN r ON l.order_id = r.order_id AND {_SAME_WINDOW}
"""

WINDOW_PAIRS_KEEPING_ITEMS_SQL = f"""
WITH {_SIDES}
SELECT coalesce(l.order_id, r.order_id) AS order_id, CASE WHEN l.seq IS NULL THEN 0.0 ELSE l.amount END AS amount,
       r.item_id
FROM l RIGHT JOIN r ON l.order_id = r.order_id AND {_SAME_WINDOW}
"""

SLIDING_WINDOW_PAIRS_SQL = f"""
WITH {_SIDES},
lw AS (SELECT l.*, epoch_us(ts) - epoch_us(ts) % 300000000 - k * 300000000 AS ws FROM l, range(2) t(k)),
rw AS (SELECT r.*, epoch_us(ts) - epoch_us(ts) % 300000000 - k * 300000000 AS ws FROM r, range(2) t(k))
SELECT lw.order_id, lw.amount, rw.item_id, make_timestamp(lw.ws) AS window_start
FROM lw JOIN rw ON lw.order_id = rw.order_id AND lw.ws = rw.ws
"""

INTERVAL_PAIRS_SQL = f"""
WITH {_SIDES}
SELECT l.order_id, l.amount, r.item_id FROM l JOIN r ON l.order_id = r.order_id AND {_IN_INTERVAL}
"""

INTERVAL_PAIRS_KEEPING_AMOUNTS_SQL = f"""
WITH {_SIDES}
SELECT l.order_id, l.amount, CASE WHEN r.seq IS NULL THEN 0 ELSE r.item_id END AS item_id
FROM l LEFT JOIN r ON l.order_id = r.order_id AND {_IN_INTERVAL}
"""

_SESSIONS = """
a AS (SELECT order_id, epoch_us(ts) AS t FROM l UNION ALL SELECT order_id, epoch_us(ts) FROM r),
s1 AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY order_id ORDER BY t) <= 300000000 THEN 0 ELSE 1 END AS nw
       FROM a),
s2 AS (SELECT *, sum(nw) OVER (PARTITION BY order_id ORDER BY t, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s1),
s AS (SELECT order_id, min(t) AS st, max(t) AS en FROM s2 GROUP BY order_id, sid)"""

SESSION_PAIRS_SQL = f"""
WITH {_SIDES}, {_SESSIONS}
SELECT l.order_id, l.amount, r.item_id, make_timestamp(s.st) AS session_start,
       make_timestamp(s.en + 300000000) AS session_end
FROM l JOIN s ON l.order_id = s.order_id AND epoch_us(l.ts) BETWEEN s.st AND s.en
JOIN r ON r.order_id = s.order_id AND epoch_us(r.ts) BETWEEN s.st AND s.en
"""

SESSION_PAIRS_KEEPING_AMOUNTS_SQL = f"""
WITH {_SIDES}, {_SESSIONS}
SELECT l.order_id, l.amount, CASE WHEN r.seq IS NULL THEN 0 ELSE r.item_id END AS item_id,
       make_timestamp(s.st) AS session_start, make_timestamp(s.en + 300000000) AS session_end
FROM l JOIN s ON l.order_id = s.order_id AND epoch_us(l.ts) BETWEEN s.st AND s.en
LEFT JOIN r ON r.order_id = s.order_id AND epoch_us(r.ts) BETWEEN s.st AND s.en
"""

WINDOW_COGROUPS_SQL = f"""
WITH {_SIDES},
lw AS (SELECT order_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS ws, amount FROM l),
rw AS (SELECT order_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS ws, item_id FROM r),
k AS (SELECT order_id, ws FROM lw UNION SELECT order_id, ws FROM rw),
la AS (SELECT order_id, ws, list_sort(list(amount)) AS amounts FROM lw GROUP BY ALL),
ra AS (SELECT order_id, ws, list_sort(list(item_id)) AS item_ids FROM rw GROUP BY ALL)
SELECT k.order_id, make_timestamp(k.ws) AS window_start, coalesce(la.amounts, []::DOUBLE[]) AS amounts,
       coalesce(ra.item_ids, []::BIGINT[]) AS item_ids
FROM k LEFT JOIN la ON la.order_id = k.order_id AND la.ws = k.ws
LEFT JOIN ra ON ra.order_id = k.order_id AND ra.ws = k.ws
"""

ITEMS_OF_LOGGED_ORDERS_SQL = """
SELECT DISTINCT order_id, item_id, make_timestamp(epoch_us(ts)) AS ts, seq
FROM item_logs WHERE order_id IN (SELECT order_id FROM order_logs)
"""


def order_latest_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the amount of its last log row (a later row corrects an earlier one) and
    how many distinct amount rows the order logged."""
    rows = amounts(spark, data_dir)
    latest = merges.replace_latest(rows, ["order_id"])
    revisions = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("logged"))
    return latest.join(revisions, "order_id").select("order_id", "amount", "ts", "seq", "logged")


LATEST_ORDER_AMOUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_logs)
SELECT order_id, arg_max(amount, seq) AS amount, make_timestamp(epoch_us(arg_max(ts, seq))) AS ts, max(seq) AS seq,
       count(*) AS logged
FROM l GROUP BY order_id
"""

JOIN_COVERAGE_SQL = f"""
WITH {_SIDES},
f AS (SELECT l.*,
             EXISTS (SELECT 1 FROM r WHERE r.order_id = l.order_id AND {_SAME_WINDOW}) AS w,
             EXISTS (SELECT 1 FROM r WHERE r.order_id = l.order_id AND {_IN_INTERVAL}) AS i
      FROM l)
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour, count(*) AS amounts,
       count(*) FILTER (WHERE w) AS window_matched, count(*) FILTER (WHERE i) AS interval_matched,
       count(*) FILTER (WHERE i AND NOT w) AS interval_only
FROM f GROUP BY ALL
"""


# --- shop reports ---------------------------------------------------------------------------

def item_hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items ordered most often in the last hour, renewed every five minutes."""
    counts = sliding_sum(items(spark, data_dir), ["item_id"], "ts", 60 * MINUTE, 5 * MINUTE, "item_id")
    best = Window.partitionBy("window_start").orderBy(F.desc("events"), "item_id")
    return counts.withColumn("rank", F.row_number().over(best)).where("rank <= 10").select(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rank", "item_id", F.col("events").alias("times_ordered"))


HOT_LIST_SQL = """
WITH u AS (SELECT seq, any_value(item_id) AS item_id, any_value(epoch_us(ts)) AS t FROM item_logs GROUP BY seq),
w AS (SELECT item_id, unnest(generate_series(t - t % 300000000 + 300000000, t - t % 300000000 + 3600000000, 300000000)) AS e FROM u)
SELECT make_timestamp(e) AS window_end, (row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, item_id))::INT AS rank, item_id, count(*) AS times_ordered
FROM w GROUP BY e, item_id QUALIFY rank <= 10
"""


def order_amount_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amount did not follow within five minutes of their first item, and when it came, if ever."""
    logged = items(spark, data_dir).groupBy("order_id").agg(F.min("ts").alias("first_item_ts"), F.count("*").alias("items"))
    # The earliest amount decides; copies of it change nothing.
    amounts = load(spark, data_dir, "order_logs").groupBy("order_id").agg(F.min(F.struct("ts", "seq", "amount")).alias("paid"))
    due = logged.withColumn("deadline", F.col("first_item_ts") + F.expr("INTERVAL 5 MINUTES")).join(amounts, "order_id", "left")
    return due.where("paid is null or paid.ts > deadline").select(
        "order_id", "first_item_ts", "deadline", "items", F.col("paid.ts").alias("amount_ts"), F.col("paid.amount").alias("amount"))


OVERDUE_AMOUNTS_SQL = """
WITH i AS (SELECT order_id, min(ts) AS first_item_ts, min(ts) + INTERVAL 5 MINUTE AS deadline, count(DISTINCT seq) AS items FROM item_logs GROUP BY order_id),
a AS (SELECT order_id, ts AS amount_ts, amount FROM order_logs QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1)
SELECT i.order_id, first_item_ts, deadline, items, amount_ts, amount FROM i LEFT JOIN a USING (order_id) WHERE amount_ts IS NULL OR amount_ts > deadline
"""


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the five others whose orders overlap most with its own."""
    return closest_members(load(spark, data_dir, "item_logs"), "order_id", "item_id", 5).select(
        F.col("member").alias("item_id"), "rank", F.col("other").alias("other_item_id"), F.col("together").alias("orders_together"), "similarity")


RECOMMENDATIONS_SQL = """
WITH h AS (SELECT DISTINCT order_id, item_id FROM item_logs),
n AS (SELECT item_id, count(*) AS orders FROM h GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS orders_together FROM h a JOIN h b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, orders_together / (x.orders + y.orders - orders_together) AS similarity FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = p.other_item_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id))::INT AS rank, other_item_id, orders_together, similarity
FROM s QUALIFY rank <= 5
"""
