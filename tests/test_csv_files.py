from landfall.sources import csv
from landfall.sources.csv import read_header, read_landed_csv, write_csv, write_csv_file
from landfall.sources.files import list_entries


def test_one_file_is_written_by_many_tasks(spark, scratch):
    rows = [(i, None if i % 7 == 0 else f' row "{i}",\nsecond line é', "") for i in range(1000)]  # invented text
    df = spark.createDataFrame(rows, "id long, `a,b` string, c string").repartition(5).sortWithinPartitions("id")
    write_csv(df, f"{scratch}/plain")
    plain = next(e.path for e in list_entries(spark, f"{scratch}/plain") if e.name.startswith("part-"))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("one-file", "")
    path = write_csv_file(df, scratch, "rows.csv")
    tasks = [jobs.getStageInfo(s).numTasks for j in jobs.getJobIdsForGroup("one-file") for s in jobs.getJobInfo(j).stageIds
             if jobs.getStageInfo(s)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert open(path, "rb").read() == open(plain.removeprefix("file:"), "rb").read()
    assert min(tasks) > 1 and read_landed_csv(spark, path, columns=read_header(spark, path)).count() == 1000
    assert [e.name for e in list_entries(spark, scratch)] == ["plain", "rows.csv"]


def test_a_table_without_rows_is_a_header(spark, scratch):
    path = write_csv_file(spark.createDataFrame([], "a long, b string"), scratch, "none.csv")
    assert open(path).read() == "a,b\n"


def test_large_files_with_line_breaks_are_parsed_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "WHOLE_BYTES", 0)
    # Invented records: values over several lines, doubled quotes, commas, empty lines in and between records.
    rows = [f'{i},plain {i},x\n' if i % 3 else f'{i},"two ""{i}"",\n\nlines\r\n{"é" * (i % 50)}",""\n' + "\n" * (i % 2)
            for i in range(2000)]
    text = 'a,"b\nc",d\n' + "".join(rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for name, content, tasks in (("unix", text, 5), ("dos", text.replace("\r", "").replace("\n", "\r\n"), 5),
                                     ("stray", text + '5,6" wide,7\n8,9,"two\nlines"\n9,9" wide,9\n', 1)):
            path = f"{scratch}/{name}.csv"
            with open(path, "w", encoding="utf-8", newline="") as out:
                out.write(content)
            header = read_header(spark, path)
            whole = csv.csv_reader(spark).schema(", ".join(f"`{c}` string" for c in header)).csv(path).collect()
            found = csv.read_in_file_order(spark, path, True, header)
            assert [r[2:] for r in sorted(found.collect(), key=lambda r: r[csv.ORD_COL])] == [tuple(r) for r in whole], name
            assert len(whole) >= 2000 and found.rdd.getNumPartitions() >= tasks
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_files_are_searched_for_line_breaks_once_until_they_change(spark, scratch):
    paths = [f"{scratch}/{name}.csv" for name in ("flat", "broken")]
    for path, text in zip(paths, ("a\n1\n", 'a\n"1\n2"\n')):
        with open(path, "w") as out:
            out.write(text)
    spark.sparkContext.setJobGroup("searches", "")
    try:
        assert [csv.names_spanning_lines(spark, paths) for _ in range(3)] == [{"broken.csv"}] * 3
        first = len(spark.sparkContext.statusTracker().getJobIdsForGroup("searches"))
        assert csv.names_spanning_lines(spark, paths[1:]) == {"broken.csv"}
        assert csv.names_spanning_lines(spark, paths[:1]) == set()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("searches")) == first <= 2
        with open(paths[0], "w") as out:
            out.write('a\n"1\n2\n3"\n')
        assert csv.names_spanning_lines(spark, paths) == {"flat.csv", "broken.csv"}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
