"""Seed files read line by line: airports CSV, client CSV files and the brand list.

Lines are split on ',' with no quote handling, and trailing empty fields are
dropped (the behaviour of Java's ``String.split``). Input is a table of
(file, line_no, line) rows, e.g. ``spark.read.text`` with line numbers, so the
files are read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import number_within_key

_BOM = "﻿"


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, trailing empty fields dropped."""
    trimmed = F.regexp_replace(line, r",+\z", "")  # "$" would also match before a final line ending
    return F.split(trimmed, ",", -1)


def airports_from_lines(lines: DataFrame, file: str = "airports.csv") -> DataFrame:
    """(line_no, iata_code, name) from headerless ``name,iata`` lines; short lines are skipped."""
    f = lines.where(F.col("file") == file).select("line_no", split_fields(F.col("line")).alias("_f"))
    return f.where(F.size("_f") >= 2).select(
        "line_no", F.get("_f", 1).alias("iata_code"), F.get("_f", 0).alias("name")
    )


def brands_from_lines(lines: DataFrame, file: str = "aircraft_brands.txt") -> DataFrame:
    """(line_no, brand): every non-empty line exactly as written."""
    return lines.where((F.col("file") == file) & (F.col("line") != "")).select(
        "line_no", F.col("line").alias("brand")
    )


def clients_from_lines(lines: DataFrame, prefix: str = "clients_") -> DataFrame:
    """(id, firstname, lastname, email) from headerless client CSV files.

    A trailing carriage return and a leading byte-order mark are removed. Lines
    with fewer than three fields are skipped; ids number the remaining lines
    1, 2, ... in (file, line_no) order, computed without a global sort into one task.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "\r$", ""), "^" + _BOM, "")
    f = lines.where(F.col("file").startswith(prefix)).select("file", "line_no", split_fields(clean).alias("_f"))
    valid = f.where(F.size("_f") >= 3).select(
        "file", "line_no",
        F.get("_f", 0).alias("firstname"), F.get("_f", 1).alias("lastname"), F.get("_f", 2).alias("email"),
    )
    numbered = number_within_key(valid, [], ["file", "line_no"], "id")
    return numbered.select(F.col("id").cast("long").alias("id"), "firstname", "lastname", "email")
