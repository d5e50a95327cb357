"""Jobs over ``topic_messages``: the staff-name topic as a consumer receives it.

A message is identified by (topic, kpartition, msg_offset); a message delivered
twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.common import distinct_deliveries
from tidewater.operators.windows import tumbling_start
from tidewater.sources.messages import LINE_PATTERN, MAX_ID, decode, decoded_rows
from tidewater.sources.tables import load

MESSAGE_KEY = ["topic", "kpartition", "msg_offset"]
HOUR = 3_600_000_000


def unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(load(spark, data_dir, "topic_messages"), MESSAGE_KEY)


def decode_topic(messages: DataFrame) -> DataFrame:
    """Decoded rows of unbroken messages: topic, kpartition, msg_offset, line_index, id, name."""
    return decoded_rows(decode(messages), MESSAGE_KEY)


def topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded row of the topic, each message consumed once (batch form of the ingest)."""
    return decode_topic(unique_messages(spark, data_dir))


def message_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and broker hour: messages, broken messages and rows decoded from the rest."""
    d = decode(unique_messages(spark, data_dir))
    return (d.groupBy("topic", tumbling_start("broker_ts", HOUR).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("broken").cast("long")).alias("broken"),
                 F.sum(F.when(~F.col("broken"), F.size("lines")).otherwise(0)).cast("long").alias("decoded_rows")))


def topic_latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current name per id: from the latest message by broker time, then topic, partition,
    offset and line."""
    rows = decoded_rows(decode(unique_messages(spark, data_dir)), [*MESSAGE_KEY, "broker_ts"])
    order = F.struct("broker_ts", "topic", "kpartition", "msg_offset", "line_index")
    return (rows.groupBy("id").agg(F.max_by(F.struct("name", "broker_ts"), order).alias("_w"))
            .select("id", "_w.name", "_w.broker_ts"))


# --- SQL statements of what the jobs above return (DuckDB dialect) -------------------------

_DECODED = f"""
m AS (SELECT DISTINCT ON (topic, kpartition, msg_offset) * FROM topic_messages),
d AS (SELECT *, list_filter(string_split(value, chr(10)), lambda x: x <> '') AS lines FROM m),
v AS (SELECT *, len(list_filter(lines, lambda x: NOT (
          regexp_full_match(x, '{LINE_PATTERN.replace('*+', '*')}') AND
          (length(regexp_extract(x, '"id"[ \\t\\r\\n]*:[ \\t\\r\\n]*([0-9]+)', 1)) < 20 OR
           regexp_extract(x, '"id"[ \\t\\r\\n]*:[ \\t\\r\\n]*([0-9]+)', 1) <= '{MAX_ID}')))) > 0 AS broken
      FROM d),
e AS (SELECT topic, kpartition, msg_offset, broker_ts, unnest(lines) AS line,
             generate_subscripts(lines, 1) - 1 AS line_index
      FROM v WHERE NOT broken),
x AS (SELECT topic, kpartition, msg_offset, broker_ts, line_index::INTEGER AS line_index,
             regexp_extract(line, '"id"[ \\t\\r\\n]*:[ \\t\\r\\n]*([0-9]+)', 1)::DECIMAL(20,0) AS id,
             json_extract_string(line, '$.name') AS name
      FROM e)"""

DECODED_TOPIC_ROWS_SQL = f"""
WITH {_DECODED}
SELECT topic, kpartition, msg_offset, line_index, id, name FROM x
"""

HOURLY_REJECTS_SQL = f"""
WITH {_DECODED}
SELECT topic, make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 3600000000) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE broken) AS broken,
       sum(CASE WHEN broken THEN 0 ELSE len(lines) END)::BIGINT AS decoded_rows
FROM v GROUP BY ALL
"""

LATEST_NAMES_SQL = f"""
WITH {_DECODED}
SELECT id, name, make_timestamp(epoch_us(broker_ts)) AS broker_ts FROM x
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_ts DESC, topic DESC, kpartition DESC,
                                                   msg_offset DESC, line_index DESC) = 1
"""
