"""Delimited export files (CSV or TSV) read with a declared schema, bad lines quarantined.

Files are read as text, never with schema inference.  Each line is cleaned (one
trailing carriage return and a leading byte-order mark dropped), blank lines and
header lines are skipped, and every other line is either parsed into typed
columns or sent to a quarantine with the reason it failed.  All of it runs as
column expressions in the JVM, and several tasks may share a file.

Tables are exported as CSV, TSV and JSON in a way that every value survives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# Field order of the staff export files.
STAFF_FIELDS = ["emp_id", "name", "work_place", "age", "depart", "salary"]
STAFF_SCHEMA = "emp_id int, name string, work_place string, age smallint, depart string, salary decimal(9,2)"
INT_MAX = 2_147_483_647


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file below ``path``: ``file_name``, ``line_no`` (from 1), ``line``.

    The file name comes from a ``file_name`` partition folder when the files are laid out that
    way, else from the file's own path.  Listing happens on every read, so files added by others
    appear on the next read.
    """
    return numbered_lines(file_lines(spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)))


def file_lines(raw: DataFrame) -> DataFrame:
    """``file_name``, ``part`` (where the part of the file that a task reads begins) and ``line`` of text files."""
    path = F.col("_metadata.file_path")

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # A folder's name is escaped by the table layout, and again as part of an address.
    folder = F.regexp_extract(path, "/file_name=([^/]*)/", 1)
    name = F.when(folder != "", decoded(decoded(folder))).otherwise(path)
    return raw.select(name.alias("file_name"), path.alias("path"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files that several tasks may share.

    Each task counts on from line to line, so a line's place in its part is known at once.  The
    lines of the parts before it are added from a small table with one row for each part.  The
    lines are kept in the checkpoint folder, so that each of many small files is opened once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    counted = lines.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    parts = counted.groupBy("path", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("path", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start"))
    return counted.join(starts, ["path", "part"]).select("file_name", (F.col("id") + F.col("start")).cast("int").alias("line_no"), "line")


def _clean(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), "\\A\ufeff", "")


def _csv_fields(line: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """(field count, struct of fields) for a comma-separated line with optional double quotes."""
    unquoted = F.regexp_replace(line, '"[^"]*+"', "")
    count = F.size(F.split(unquoted, ",", -1))
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = F.from_csv(line, schema, {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return count, parsed


def _tsv_fields(line: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    parts = F.split(line, "\t", -1)
    return F.size(parts), F.struct(*[F.get(parts, i).alias(f) for i, f in enumerate(fields)])


def _is_int(text: Column, upper: int) -> Column:
    digits = text.rlike("\\A[0-9]+\\z")
    trimmed = F.regexp_replace(text, "\\A0+(?=.)", "")
    return digits & (F.length(trimmed) <= len(str(upper))) & \
        (F.when(digits & (F.length(trimmed) <= len(str(upper))), trimmed).cast("decimal(20,0)") <= F.lit(upper))


def _is_money(text: Column) -> Column:
    shape = text.rlike("\\A[+-]?(?:[0-9]+(?:\\.[0-9]{1,2})?|\\.[0-9]{1,2})\\z")
    return shape & (F.abs(F.when(shape, text).cast("decimal(38,2)")) < F.lit(10_000_000))


def _fields(lines: DataFrame, sep: str) -> DataFrame:
    """Cleaned non-blank, non-header lines of one file type, with ``_n`` and the six fields."""
    header = sep.join(STAFF_FIELDS)
    kept = lines.withColumn("_l", _clean(F.col("line"))).where((F.trim("_l") != "") & (F.col("_l") != header))
    count, row = _csv_fields(F.col("_l"), STAFF_FIELDS) if sep == "," else _tsv_fields(F.col("_l"), STAFF_FIELDS)
    return kept.select("file_name", "line_no", "line", count.alias("_n"), row.alias("_f")) \
        .select("file_name", "line_no", "line", "_n",
                *[F.coalesce(F.col(f"_f.{name}"), F.lit("")).alias(name) for name in STAFF_FIELDS])


def parse_staff_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into (valid typed rows, quarantined lines with a reason).

    ``.csv`` files are comma-separated and may double-quote a field; ``.tsv`` files
    are tab-separated.  A line is valid with exactly six fields, a non-negative
    ``int`` emp_id, an age from 0 to 255 and a salary with at most two decimals that
    fits ``decimal(9,2)``.  Text fields are kept exactly as read.  Lines of other
    files are quarantined as of unknown type.
    """
    name = F.lower(F.col("file_name"))
    csv = _fields(lines.where(name.endswith(".csv")), ",")
    tsv = _fields(lines.where(name.endswith(".tsv")), "\t")
    other = (lines.where(~name.endswith(".csv") & ~name.endswith(".tsv"))
             .where(F.trim(_clean(F.col("line"))) != "")
             .select("file_name", "line_no", "line", F.lit("unknown file type").alias("reason")))
    parsed = csv.unionByName(tsv)
    reason = (F.when(F.col("_n") != len(STAFF_FIELDS), F.lit("wrong number of fields"))
              .when(~_is_int(F.col("emp_id"), INT_MAX), F.lit("bad emp_id"))
              .when(~_is_int(F.col("age"), 255), F.lit("bad age"))
              .when(~_is_money(F.col("salary")), F.lit("bad salary")))
    judged = parsed.withColumn("reason", reason)
    valid = judged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("emp_id").cast("int").alias("emp_id"), "name", "work_place",
        F.col("age").cast("smallint").alias("age"), "depart", F.col("salary").cast("decimal(9,2)").alias("salary"))
    quarantine = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason") \
        .unionByName(other)
    return valid, quarantine


def register_files(spark: SparkSession, name: str, files_dir: str) -> None:
    """Register the text files below ``files_dir`` as table ``name``, one row for each line.

    Dropping the table keeps the files.
    """
    place = files_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (value STRING) USING text OPTIONS (lineSep '\\n', recursiveFileLookup 'true') LOCATION '{place}'")


def staff_file_table(spark: SparkSession, table: str, quarantine_dir: str) -> DataFrame:
    """Valid rows of the staff export files registered as ``table``; bad lines go to ``quarantine_dir``.

    Files are listed anew, so those added since the last read take part.  They are listed just
    once, from the table's location; refreshing the table would do so several times.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    valid, quarantine = parse_staff_lines(read_lines(spark, location))
    quarantine.write.mode("overwrite").parquet(quarantine_dir)
    return valid


def ingest_export_files(spark: SparkSession, files_dir: str, table_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Ingest export files as they land below ``files_dir``, each file exactly once.

    The file stream remembers which files it consumed in the checkpoint; every
    micro-batch's valid rows and quarantined lines go to folders named by the batch
    id, so a replayed batch replaces its own output.
    """
    from tidewater.streaming.runner import for_each_batch, write_batch

    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = file_lines(reader.format("text").load(files_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = parse_staff_lines(numbered_lines(batch))
        write_batch(valid, table_dir, batch_id)
        write_batch(quarantine, quarantine_dir, batch_id)

    for_each_batch(stream, handle, checkpoint_dir)


# Text is quoted where it needs to be, with quotes doubled; missing text is nothing at all, empty
# text a pair of quotes.  Spaces and line breaks inside text stay as they are.
DELIMITED = {"quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
FORMATS = {
    "csv": ("csv", DELIMITED | {"sep": ","}),
    "tsv": ("csv", DELIMITED | {"sep": "\t"}),
    "json": ("json", {"ignoreNullFields": "false"}),
}
# What the reader turns missing text into on its way to NULL: a code point that Unicode bars from texts.
MISSING = "\U0010ffff"
# Line breaks inside quotes keep a delimited file from being shared by tasks, so files are kept small.
FILE_ROWS = 1_000_000


def export_files(df: DataFrame, folder: str) -> None:
    """Write all rows as CSV, TSV and JSON files to one folder each below ``folder``."""
    for name, (source, options) in FORMATS.items():
        df.write.format(source).options(**options, maxRecordsPerFile=FILE_ROWS).save(f"{folder}/{name}")


def read_exported_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of all three exports with their ``format``, read with the declared ``schema``."""
    found = []
    for name, (source, options) in FORMATS.items():
        whole = {"multiLine": "true", "emptyValue": "", "nullValue": MISSING} if source == "csv" else {}
        rows = spark.read.schema(schema).options(**options, **whole, mode="FAILFAST").format(source).load(f"{folder}/{name}")
        found.append(rows.select(F.lit(name).alias("format"), "*"))
    return reduce(DataFrame.unionByName, found)
