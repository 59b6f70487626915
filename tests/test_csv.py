"""The CSV extract reader on small made-up files."""

import os
import tempfile

from cohortkit.sources.csv import file_headers, read_raw_csv

# Made-up extract files for the test: the second file orders its header
# differently, quotes a comma, a doubled quote and a line break, and uses NA
# tokens, padded values and a repeated header.
FILE_A = 'DurableKey,PortalStatus,Notes\n1,Activated,"said ""hi"", then left"\n2, NA ,"two\nlines"\n3,NA,\n'
FILE_B = 'PortalStatus,DurableKey,Notes,DurableKey\nPending,7,#N/A,9\n,8,null,10\n'


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
        fh.write(text)


def test_reads_each_file_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a.csv", FILE_A)
    _write(folder, "b.csv", FILE_B)
    rows = {(r["src_file"], r["src_line"]): r for r in read_raw_csv(spark, folder).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2), ("b.csv", 3)}
    assert rows[("a.csv", 2)]["Notes"] == 'said "hi", then left'
    assert rows[("a.csv", 3)]["PortalStatus"] == " NA "
    assert rows[("a.csv", 3)]["Notes"] == "two\nlines"
    assert rows[("a.csv", 4)]["PortalStatus"] is None and rows[("a.csv", 4)]["Notes"] is None
    assert rows[("b.csv", 2)]["DurableKey"] == "7" and rows[("b.csv", 2)]["PortalStatus"] == "Pending"
    assert rows[("b.csv", 2)]["Notes"] is None
    assert rows[("b.csv", 3)]["DurableKey"] == "8" and rows[("b.csv", 3)]["PortalStatus"] is None
    assert rows[("b.csv", 3)]["Notes"] is None


def test_headers_of_many_small_files_take_few_jobs(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for i in range(20):
        _write(folder, f"{i}.csv", f"DurableKey,Field{i}\n{i},x\n")
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).count()
    before = max(tracker.getJobIdsForGroup(None))
    headers = file_headers(spark, folder)
    spark.range(1).count()
    assert max(tracker.getJobIdsForGroup(None)) - before < 10
    assert {os.path.basename(file): header for file, header in headers.items()} == {f"{i}.csv": ["DurableKey", f"Field{i}"] for i in range(20)}


def test_headers_do_not_depend_on_the_size_of_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    _write(folder, "a b%20#1.csv", "﻿DurableKey,Notes\r\n1,x\r\n")
    _write(folder, "no rows.csv", '"Durable,Key"')
    _write(folder, "empty.csv", "")
    expected = {"a b%20#1.csv": ["DurableKey", "Notes"], "no rows.csv": ["Durable,Key"]}
    for whole_file_bytes in (0, 1 << 20):
        found = file_headers(spark, folder, whole_file_bytes)
        assert {os.path.basename(file): header for file, header in found.items()} == expected
