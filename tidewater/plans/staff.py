"""Jobs over ``staff_log``: inserts into the staff table, also read as a change log.

Merges group by the partition key ``work_place`` plus the sort key
``(emp_id, name)``; text compares exactly (case, spaces, code points).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewater.functions.scalars import month_key, utc_date
from tidewater.operators import merges
from tidewater.operators.common import bounded_broadcast, distinct_deliveries
from tidewater.session import run_dir
from tidewater.sources.files import STAFF_FIELDS, STAFF_SCHEMA, export_files, read_exported_files
from tidewater.sources.layouts import ClusteredTable, union_tables, write_partitioned, write_sharded
from tidewater.sources.tables import SCHEMAS, STAFF_COLUMNS, load

PARTITION = ["work_place"]
SORT_KEY = ["emp_id", "name"]
MERGE_KEY = PARTITION + SORT_KEY
AS_OF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
DAY = 86_400_000_000


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staff_log")


def unique_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_deliveries(staff(spark, data_dir))


# --- merges on read ---------------------------------------------------------------------------

def staff_replace_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, employee id and name: the highest version, the later insert on ties."""
    return merges.replace_by_version(staff(spark, data_dir), MERGE_KEY).select(*STAFF_COLUMNS)


def staff_summing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, employee id and name: summed salary; other columns from the first insert."""
    return merges.summing_merge(unique_staff(spark, data_dir), MERGE_KEY, ["salary"]).select(*STAFF_COLUMNS)


def staff_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with every cancel row and the state row it cancels removed."""
    return merges.collapse(unique_staff(spark, data_dir), MERGE_KEY).select(*STAFF_COLUMNS)


def live_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after cancelling opposite signs per key and version (any arrival order)."""
    return merges.versioned_collapse(unique_staff(spark, data_dir), MERGE_KEY)


def staff_current_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary bill per city and department over the live states."""
    live = live_states(spark, data_dir).where(F.col("sign") > 0)
    return live.groupBy("work_place", "depart").agg(
        F.countDistinct("emp_id", "name").alias("headcount"), F.sum("salary").alias("salary_total"))


def staff_signed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary totals per employee from the unmerged change log, weighted by sign."""
    s = merges.signed_sum(unique_staff(spark, data_dir), SORT_KEY, "salary")
    return s.select("emp_id", "name", F.col("salary_net").cast("decimal(20,2)").alias("salary_net"), "sign_net")


def salary_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial salary aggregates per employee, name and UTC insert day (sign ignored)."""
    rows = unique_staff(spark, data_dir).withColumn("day", utc_date("insert_ts"))
    return merges.aggregate_states(rows, ["emp_id", "name", "day"], "salary")


def staff_salary_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storable partial salary aggregates per employee and insert day."""
    return salary_states(spark, data_dir)


def staff_aggregating_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the per-day partial states into one unfinished state per employee and name."""
    return merges.fold_states(salary_states(spark, data_dir), SORT_KEY, "salary")


def staff_salary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-day partial states into finished totals per employee and name."""
    folded = merges.fold_states(salary_states(spark, data_dir), SORT_KEY, "salary")
    return merges.finish_states(folded, SORT_KEY, "salary")


def staff_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff inserts enriched with their work place's region (exact text match only)."""
    places = bounded_broadcast(load(spark, data_dir, "work_places").select("work_place", "region_name"))
    return unique_staff(spark, data_dir).join(places, on="work_place", how="inner") \
        .select("seq", "emp_id", "name", "work_place", "region_name")


def staff_ttl_column(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     ttl_days: int = 3) -> DataFrame:
    """Salary cleared to its default 0.00 once a row is ``ttl_days`` past its insert."""
    expired = F.unix_micros("insert_ts") + F.lit(ttl_days * DAY) <= F.lit(int(as_of.timestamp()) * 1_000_000)
    return staff(spark, data_dir).withColumn(
        "salary", F.when(expired, F.lit(0).cast("decimal(9,2)")).otherwise(F.col("salary")))


# --- jobs that write and maintain tables -----------------------------------------------------

def _new_table(spark: SparkSession, job: str, rows: DataFrame) -> ClusteredTable:
    location = run_dir(spark, job)
    name = f"tw_{job}_{location.rsplit('/', 1)[-1][:12]}"
    return ClusteredTable(spark, name, location, PARTITION, SORT_KEY, primary_key=["emp_id"]).create(rows)


def _keep_last(df: DataFrame) -> DataFrame:
    return merges.replace_latest(df, MERGE_KEY)


def staff_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert into a city-partitioned table sorted by (emp_id, name), compact it, read it back."""
    table = _new_table(spark, "staff_table", staff(spark, data_dir))
    table.compact(_keep_last)
    return table.read()


def staff_compact_partition(spark: SparkSession, data_dir: str, partition: str = "北京") -> DataFrame:
    """Compact one city's partition with keep-last-insert; other partitions stay as stored."""
    table = _new_table(spark, "staff_compact", staff(spark, data_dir))
    table.compact(_keep_last, partitions=[(partition,)])
    return table.read()


def staff_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with age >= 55, rewriting only the partitions that held them."""
    table = _new_table(spark, "staff_delete", staff(spark, data_dir))
    table.delete_where(F.col("age") >= 55)
    return table.read()


def staff_update_where(spark: SparkSession, data_dir: str, department: str = "技术部",
                       factor: str = "1.1") -> DataFrame:
    """Raise one department's salaries by ten percent, rounded half up to cents, in place."""
    table = _new_table(spark, "staff_update", staff(spark, data_dir))
    raised = F.round(F.col("salary") * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(9,2)")
    table.update_where(F.col("depart") == department, {"salary": raised})
    return table.read()


def staff_ttl_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, ttl_days: int = 7) -> DataFrame:
    """Move rows older than ``ttl_days`` after insert to cold storage; return the fresh rows."""
    table = _new_table(spark, "staff_ttl", staff(spark, data_dir))
    expired = F.unix_micros("insert_ts") + F.lit(ttl_days * DAY) <= F.lit(int(as_of.timestamp()) * 1_000_000)
    table.expire(expired, f"{table.location}/cold/as_of={as_of.date().isoformat()}")
    return table.read()


def staff_month_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write inserts with a stored month key of the insert time, partitioned by it."""
    path = f"{run_dir(spark, 'staff_month')}/table"
    write_partitioned(staff(spark, data_dir).withColumn("insert_month", month_key("insert_ts")), path,
                      ["insert_month"])
    return spark.read.schema(SCHEMAS["staff_log"] + ", insert_month int").parquet(path) \
        .select(*STAFF_COLUMNS, "insert_month")


def staff_sharded_write(spark: SparkSession, data_dir: str, shards: int = 3) -> DataFrame:
    """Route rows to shards by emp_id mod 3 and read all shards back as one table."""
    root = f"{run_dir(spark, 'staff_shards')}/table"
    write_sharded(staff(spark, data_dir), root, "emp_id", shards)
    paths = [f"{root}/shard={i}" for i in range(shards)]
    existing = [p for p in paths if _exists(spark, p)]
    return union_tables(spark, existing, SCHEMAS["staff_log"] + ", shard int", base=root) \
        .select(*STAFF_COLUMNS, "shard")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a shard folder was written (a shard with no rows has none)."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


# --- SQL statements of what the jobs above return (DuckDB dialect) -------------------------

_COLUMNS = ("seq, emp_id, name, work_place, age, depart, salary, sign, version, "
            "make_timestamp(epoch_us(insert_ts)) AS insert_ts")
_UNIQUE = "u AS (SELECT DISTINCT * FROM staff_log)"
_AS_OF_US = int(AS_OF.timestamp()) * 1_000_000

HIGHEST_VERSION_ROWS_SQL = f"""
SELECT {_COLUMNS} FROM staff_log
QUALIFY row_number() OVER (PARTITION BY work_place, emp_id, name ORDER BY version DESC, seq DESC) = 1
"""

SUMMED_SALARY_ROWS_SQL = f"""
WITH {_UNIQUE}
SELECT min(seq) AS seq, emp_id, name, work_place, arg_min(age, seq) AS age, arg_min(depart, seq) AS depart,
       sum(salary) AS salary, arg_min(sign, seq) AS sign, arg_min(version, seq) AS version,
       make_timestamp(epoch_us(arg_min(insert_ts, seq))) AS insert_ts
FROM u GROUP BY work_place, emp_id, name
"""

LIVE_HEADCOUNT_SQL = f"""
WITH {_UNIQUE},
n AS (SELECT *, sum(sign) OVER (PARTITION BY work_place, emp_id, name, version) AS net,
             row_number() OVER (PARTITION BY work_place, emp_id, name, version, sign ORDER BY seq DESC) AS rk
      FROM u),
live AS (SELECT * FROM n WHERE net > 0 AND sign = 1 AND rk <= net)
SELECT work_place, depart, count(DISTINCT (emp_id, name)) AS headcount, sum(salary) AS salary_total
FROM live GROUP BY ALL
"""

SIGNED_SALARY_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT emp_id, name, sum(salary * sign)::DECIMAL(20,2) AS salary_net, sum(sign)::BIGINT AS sign_net
FROM u GROUP BY ALL HAVING sum(sign) > 0
"""

DAILY_SALARY_STATES_SQL = f"""
WITH {_UNIQUE}
SELECT emp_id, name, make_timestamp(epoch_us(insert_ts))::DATE AS day, sum(salary) AS salary_sum,
       count(salary) AS row_count, min(salary) AS salary_min, max(salary) AS salary_max
FROM u GROUP BY ALL
"""

FOLDED_SALARY_STATES_SQL = f"""
WITH {_UNIQUE}
SELECT emp_id, name, sum(salary) AS salary_sum, count(salary) AS row_count, min(salary) AS salary_min,
       max(salary) AS salary_max
FROM u GROUP BY ALL
"""

FINISHED_SALARY_STATES_SQL = f"""
WITH {_UNIQUE}
SELECT emp_id, name, sum(salary) AS salary_sum, count(salary) AS row_count,
       sum(salary)::DOUBLE / count(salary) AS salary_avg, min(salary) AS salary_min, max(salary) AS salary_max
FROM u GROUP BY ALL
"""

STAFF_REGIONS_SQL = f"""
WITH {_UNIQUE}
SELECT u.seq, u.emp_id, u.name, u.work_place, w.region_name FROM u JOIN work_places w ON u.work_place = w.work_place
"""

EXPIRED_SALARIES_CLEARED_SQL = f"""
SELECT seq, emp_id, name, work_place, age, depart,
       CASE WHEN epoch_us(insert_ts) + {3 * DAY} <= {_AS_OF_US} THEN 0.00::DECIMAL(9,2) ELSE salary END AS salary,
       sign, version, make_timestamp(epoch_us(insert_ts)) AS insert_ts
FROM staff_log
"""

LAST_INSERT_PER_KEY_SQL = f"""
SELECT {_COLUMNS} FROM staff_log
QUALIFY row_number() OVER (PARTITION BY work_place, emp_id, name ORDER BY seq DESC) = 1
"""

ONE_PARTITION_COMPACTED_SQL = f"""
SELECT {_COLUMNS} FROM staff_log WHERE work_place IS DISTINCT FROM '北京'
UNION ALL
(SELECT {_COLUMNS} FROM staff_log WHERE work_place = '北京'
 QUALIFY row_number() OVER (PARTITION BY emp_id, name ORDER BY seq DESC) = 1)
"""

ROWS_AFTER_DELETE_SQL = f"""
SELECT {_COLUMNS} FROM staff_log WHERE NOT coalesce(age >= 55, false)
"""

ROWS_AFTER_RAISE_SQL = f"""
SELECT seq, emp_id, name, work_place, age, depart,
       CASE WHEN depart = '技术部' THEN round(salary * 1.1, 2)::DECIMAL(9,2) ELSE salary END AS salary,
       sign, version, make_timestamp(epoch_us(insert_ts)) AS insert_ts
FROM staff_log
"""

FRESH_ROWS_SQL = f"""
SELECT {_COLUMNS} FROM staff_log WHERE NOT coalesce(epoch_us(insert_ts) + {7 * DAY} <= {_AS_OF_US}, false)
"""

ROWS_WITH_MONTH_SQL = f"""
SELECT {_COLUMNS}, strftime(make_timestamp(epoch_us(insert_ts)), '%Y%m')::INTEGER AS insert_month FROM staff_log
"""

ROWS_WITH_SHARD_SQL = f"""
SELECT {_COLUMNS}, ((emp_id % 3) + 3) % 3 AS shard FROM staff_log
"""

COLLAPSED_ROWS_SQL = f"""
WITH {_UNIQUE},
r AS (SELECT *, sum(sign) OVER (PARTITION BY work_place, emp_id, name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS rs
      FROM u),
m AS (SELECT *,
             min(rs) OVER (PARTITION BY work_place, emp_id, name ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
             min(rs) OVER (PARTITION BY work_place, emp_id, name ORDER BY seq
                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
      FROM r)
SELECT {_COLUMNS} FROM m
WHERE (sign > 0 AND (later IS NULL OR later >= rs)) OR (sign < 0 AND rs < 0 AND (earlier IS NULL OR rs < earlier))
"""


# --- exchange with other systems --------------------------------------------------------------

def staff_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staff table as CSV, TSV and JSON files, and return what reading each of them gives."""
    out = run_dir(spark, "staff_export")
    export_files(staff(spark, data_dir).select(*STAFF_FIELDS), out)
    return read_exported_files(spark, out, STAFF_SCHEMA)


EXPORTED_ROWS_SQL = """
SELECT unnest(['csv', 'tsv', 'json']) AS format, emp_id, name, work_place, age, depart, salary FROM staff_log
"""


# --- history --------------------------------------------------------------------------------

def validity_spans(log: DataFrame) -> DataFrame:
    """Every state of the change log ``log`` (copies removed) with the time in which it was valid.

    A state ends when the next version begins, however late its cancel row lands; the last one
    ends with its cancel row, if it has one for each time it was added.  Versions that were
    only ever cancelled never held and give nothing.
    """
    added, cancelled = F.col("sign") == 1, F.col("sign") == -1
    state = F.struct("seq", "work_place", "age", "depart", "salary", "insert_ts")
    states = log.groupBy("emp_id", "name", "version").agg(
        F.min(F.when(added, state)).alias("state"), F.count_if(added).alias("added"), F.count_if(cancelled).alias("cancelled"),
        F.max(F.when(cancelled, F.struct("seq", "insert_ts"))).alias("cancel")).where("added > 0")
    # Versions are small numbers, so one employee has few states.
    following = F.lead("state.insert_ts").over(Window.partitionBy("emp_id", "name").orderBy("version"))
    ended = F.when(F.col("cancelled") >= F.col("added"), F.col("cancel.insert_ts"))
    return states.select("emp_id", "name", "version", "state.work_place", "state.age", "state.depart", "state.salary",
                         F.col("state.insert_ts").alias("valid_from"), F.coalesce(following, ended).alias("valid_to"))


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History table of the staff: who worked where, in which department and for what salary, from when to when."""
    return validity_spans(unique_staff(spark, data_dir))


VALIDITY_SPANS_SQL = f"""
WITH {_UNIQUE},
s AS (SELECT emp_id, name, version, min(seq) FILTER (sign = 1) AS first_seq, max(seq) FILTER (sign = -1) AS cancel_seq,
             count(*) FILTER (sign = 1) AS added, count(*) FILTER (sign = -1) AS cancelled
      FROM u GROUP BY ALL HAVING added > 0)
SELECT s.emp_id, s.name, s.version, a.work_place, a.age, a.depart, a.salary, make_timestamp(epoch_us(a.insert_ts)) AS valid_from,
       make_timestamp(epoch_us(coalesce(lead(a.insert_ts) OVER (PARTITION BY s.emp_id, s.name ORDER BY s.version),
                                        CASE WHEN cancelled >= added THEN c.insert_ts END))) AS valid_to
FROM s JOIN u a ON a.seq = s.first_seq LEFT JOIN u c ON c.seq = s.cancel_seq
"""
