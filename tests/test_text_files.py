"""Text files of all sizes and line endings are numbered alike. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

from skyledger.sources.text_files import read_lines, write_lines


@pytest.fixture()
def small_ranges(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("small_ranges", [11, 4000, 1 << 27], indirect=True)
def test_numbering_does_not_depend_on_file_sizes(spark, tmp_root, small_ranges):
    """With ranges of 11 bytes, some end between a carriage return and its line feed."""
    rng, expected = random.Random(1), {}
    os.mkdir(f"{tmp_root}/in")
    for i, size in enumerate([0, 1, 3, 20, 900] + [5] * 20):
        raw = "﻿" * (i % 2) + "".join(rng.choice(["a", " é", "\n", "\r", "\r\n"]) for _ in range(size))
        with open(f"{tmp_root}/in/file {i}+%.txt", "w", newline="", encoding="utf-8") as f:
            f.write(raw)
        lines = re.split("\r\n|\r|\n", raw.removeprefix("﻿"))
        expected |= {(f"file {i}+%.txt", n): line for n, line in enumerate(lines if lines[-1] else lines[:-1], 1)}
    found = read_lines(spark, f"{tmp_root}/in").collect()
    assert {(r.file, r.line_no): r.line for r in found} == expected and len(found) == len(expected)


def test_written_files_read_back(spark, tmp_root):
    rows = [("b=1 ü.csv", n, f"line {n}" if n % 3 else "") for n in range(1, 200)] + [("a", 1, " x,y ")]
    write_lines(spark.createDataFrame(rows, "file string, line_no long, line string").repartition(7), f"{tmp_root}/out")
    with open(f"{tmp_root}/out/b=1 ü.csv", encoding="utf-8") as f:
        assert f.read() == "".join(line + "\n" for file, _, line in rows if file != "a")
    assert sorted(tuple(r) for r in read_lines(spark, f"{tmp_root}/out").collect()) == sorted(rows)
