"""Export-file parsing: schema applied, blank and header lines skipped, bad lines quarantined."""

from tidewater.sources.files import parse_staff_lines

# made-up export lines for this test, including deliberately broken ones
LINES = [
    ("a.csv", 1, "﻿emp_id,name,work_place,age,depart,salary"),
    ("a.csv", 2, "1,tom,上海,25,技术部,20000.00"),
    ("a.csv", 3, '2,"smith, jr",北京,30,人事部,100.5\r'),
    ("a.csv", 4, ""),
    ("a.csv", 5, "3,bob,北京,n/a,财务部,1.00"),
    ("a.csv", 6, "4,amy,杭州,300,财务部,1.00"),
    ("a.csv", 7, "5,joe,杭州,20,财务部,1.001"),
    ("a.csv", 8, "6,kim,杭州,20"),
    ("a.csv", 9, "-7,neg,杭州,20,财务部,1.00"),
    ("a.csv", 10, "8,big,杭州,20,财务部,12345678.00"),
    ("a.csv", 11, "2147483648,over,杭州,20,财务部,1.00"),
    ("a.csv", 12, "9, spaced ,杭州,20,财务部,"),
    ("b.tsv", 1, "emp_id\tname\twork_place\tage\tdepart\tsalary"),
    ("b.tsv", 2, "10\tlee\t西安\t41\t法务部\t9.99"),
    ("b.tsv", 3, '11\t"q,x"\t西安\t41\t法务部\t9.99\r'),
    ("b.tsv", 4, "12\tx\t西安\t41\t法务部"),
]


def test_parse_rules(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    valid, quarantine = parse_staff_lines(lines)
    got = {(r["file_name"], r["line_no"]): r for r in valid.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("b.tsv", 2), ("b.tsv", 3)]
    assert got[("a.csv", 3)]["name"] == "smith, jr"
    assert str(got[("a.csv", 3)]["salary"]) == "100.50"
    assert got[("b.tsv", 3)]["name"] == '"q,x"'
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons == {
        ("a.csv", 5): "bad age", ("a.csv", 6): "bad age", ("a.csv", 7): "bad salary",
        ("a.csv", 8): "wrong number of fields", ("a.csv", 9): "bad emp_id", ("a.csv", 10): "bad salary",
        ("a.csv", 11): "bad emp_id", ("a.csv", 12): "bad salary", ("b.tsv", 4): "wrong number of fields"}


def test_export_files_stream_takes_each_file_once(spark):
    import tempfile

    from tidewater.sources.files import ingest_export_files

    root = tempfile.mkdtemp(prefix="files-")
    schema = "file_name string, value string"
    # made-up export files for this test
    spark.createDataFrame([("a.csv", "emp_id,name,work_place,age,depart,salary\n1,tom,上海,25,技术部,1.00\nx,bad,,,,")],
                          schema).write.partitionBy("file_name").text(f"{root}/files")
    run = (f"{root}/files", f"{root}/table", f"{root}/quarantine", f"{root}/ck")
    ingest_export_files(spark, *run)
    spark.createDataFrame([("b.tsv", "2\tbob\t北京\t30\t人事部\t2.00")], schema) \
        .write.mode("append").partitionBy("file_name").text(f"{root}/files")
    ingest_export_files(spark, *run)
    ingest_export_files(spark, *run)
    table = spark.read.parquet(f"{root}/table")
    assert sorted((r["file_name"], r["emp_id"]) for r in table.collect()) == [("a.csv", 1), ("b.tsv", 2)]
    assert [r["reason"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["bad emp_id"]


def test_several_tasks_number_the_lines_of_one_file(spark, tmp_path):
    from tidewater.sources.files import read_lines, register_files, staff_file_table

    folder = tmp_path / "files"
    (folder / "file_name=a%3A+b.csv").mkdir(parents=True)
    # made-up export lines of very different lengths, some blank, some ending in a carriage return
    lines = [f"{i},{'x' * (i * 37 % 400)},上海,25,技术部,1.00" + "\r" * (i % 5 == 0) if i % 7 else "" for i in range(3000)]
    (folder / "file_name=a%3A+b.csv" / "part.txt").write_text("\n".join(lines), newline="")
    (folder / "c.tsv").write_text("1\ttom\t北京\t30\t人事部\t2.00\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_lines(spark, str(folder))
        assert spark.read.text(str(folder / "file_name=a%3A+b.csv")).rdd.getNumPartitions() > 10
        got = [(r.line_no, r.line) for r in read.where("file_name = 'a:+b.csv'").orderBy("line_no").collect()]
        assert got == list(enumerate(lines, 1))
        register_files(spark, "export_lines_of_test", str(folder))
        assert staff_file_table(spark, "export_lines_of_test", str(tmp_path / "bad")).where("name = 'tom'").count() == 1
        (folder / "d.tsv").write_text("2\ttom\t北京\t30\t人事部\t2.00")
        assert staff_file_table(spark, "export_lines_of_test", str(tmp_path / "bad")).where("name = 'tom'").count() == 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.sql("DROP TABLE IF EXISTS export_lines_of_test")
    assert (folder / "d.tsv").exists()


def test_files_are_opened_once(spark, tmp_path):
    """Rows come from one reading of the files, so a file that changes later leaves them as they are."""
    from tidewater.sources.files import register_files, staff_file_table

    folder = tmp_path / "it's files"
    folder.mkdir()
    # made-up export lines for this test
    (folder / "a.tsv").write_text("1\ttom\t北京\t30\t人事部\t2.00\n")
    register_files(spark, "changing_files_of_test", str(folder))
    try:
        rows = staff_file_table(spark, "changing_files_of_test", str(tmp_path / "bad"))
        (folder / "a.tsv").write_text("2\tbob\t北京\t30\t人事部\t2.00\n")
        assert [r.name for r in rows.collect()] == ["tom"]
        assert [r.name for r in staff_file_table(spark, "changing_files_of_test", str(tmp_path / "bad")).collect()] == ["bob"]
    finally:
        spark.sql("DROP TABLE IF EXISTS changing_files_of_test")
    assert (folder / "a.tsv").exists()


def test_every_text_survives_an_export(spark, tmp_path):
    from tidewater.sources.files import STAFF_SCHEMA, export_files, read_exported_files

    # made-up names with everything that separates, quotes or escapes something in one of the formats
    names = ["", " ", " a ", "\t", "a\tb", '"', '""', '"a"', 'a"b', 'a",b', "\\", "a\\", '\\"', "\\n", "\\N", "a\nb", "\n", "a\r\nb", "\r", "a\r", "null", "NULL", "#a", ",", "a,b", "'", "{}", "é漢😀", "\ufeffa", "\u2028", "\u0000", "\u0001", "x" * 100_000, None]
    rows = [(i, name, names[-i - 1], i, name, None if i == 3 else f"{i}.10") for i, name in enumerate(names)] * 2
    df = spark.createDataFrame(rows, "emp_id int, name string, work_place string, age int, depart string, salary string")
    df = df.selectExpr("emp_id", "name", "work_place", "cast(age as smallint) age", "depart", "cast(salary as decimal(9,2)) salary")
    export_files(df, str(tmp_path / "out"))
    got = read_exported_files(spark, str(tmp_path / "out"), STAFF_SCHEMA).collect()
    want = sorted((tuple(r) for r in df.collect()), key=repr)
    for name in ("csv", "tsv", "json"):
        found = sorted((tuple(r)[1:] for r in got if r.format == name), key=repr)
        assert [(a, b) for a, b in zip(found, want, strict=True) if a != b] == [], name
