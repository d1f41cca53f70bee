"""Take stock of landing folders: which CSV datasets they hold and what loads.

A dataset is all files '<dataset>-<part>.csv' directly in the folder. Only the
list of files, one header line of each and one count per block of a file pass
through the driver.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = "dataset string, status string, row_count bigint, column_count int"
_VALUE = r'"(?:[^"]++|"")*+'  # a quoted value without its closing quote
OPEN_LINE = re.compile(rf'(?:(?:{_VALUE}"[^,]*+|(?!")[^,]*+),)*+{_VALUE}', re.DOTALL)


def csv_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names and sizes of the CSV files directly in a folder, empty ones included."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return {f.getPath().getName(): f.getLen() for f in found if f.isFile() and f.getPath().getName().endswith(".csv")}


def dataset_of(file: str) -> str:
    stem = file.removesuffix(".csv")
    return stem.rsplit("-", 1)[0]


def headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[bool, str]]:
    """For each file: whether all of it is UTF-8, and its first line with text."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    first = F.min_by("value", F.when(F.trim("value") != "", F.col("place")))
    found = lines.groupBy("file").agg(F.every(F.is_valid_utf8("value")).alias("valid"), first.alias("header"))
    return {unquote(r.file): (r.valid, r.header or "") for r in found.withColumn(
        "header", F.when(F.col("valid"), F.col("header"))).collect()}


def leaves_open(line: str) -> bool:
    """Whether a line that begins outside quotes ends within a quoted CSV value."""
    return OPEN_LINE.fullmatch(line) is not None


def block_records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records that begin in each block of lines, and whether a quoted value is open
    after it; both for a block that begins outside quotes and for one within."""
    blocks: dict[tuple[str, int], list] = {}
    for batch in batches:
        for place, lines in batch.groupby(["file", "block"], sort=False)["value"]:
            states = blocks.setdefault(place, [[0, False], [0, True]])
            filled = np.concatenate([[0], np.cumsum(~lines.isin(["", "\r"]).to_numpy())])
            quoted = np.flatnonzero(lines.str.contains('"', regex=False).to_numpy())
            for state in states:
                begin = 0
                for at, line in zip(quoted, lines.iloc[quoted]):
                    records, within = state
                    state[:] = (records + (0 if within else int(filled[at + 1] - filled[begin])),
                                leaves_open('"' + line if within else line))
                    begin = at + 1
                state[0] += 0 if state[1] else int(filled[-1] - filled[begin])
    if blocks:
        yield pd.DataFrame([(*place, *outside, *within) for place, (outside, within) in blocks.items()],
                           columns=["file", "block", "records", "open", "records_within", "open_within"])


def block_counts(spark: SparkSession, paths: list[str]) -> list[Row]:
    """What `block_records` finds in each block of the files, in their order."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    found = lines.mapInPandas(block_records, "file string, block bigint, records bigint, open boolean, "
                                             "records_within bigint, open_within boolean")
    return sorted(found.collect(), key=lambda r: (r.file, r.block))


def record_counts(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """CSV records of each file, its header included; quoted line ends don't end one.

    Large files are read in blocks side by side. A block can't know if it begins
    within a quoted value, so it is counted for both cases, and the blocks before
    it decide. Files without line feeds have other line ends and are left to the
    CSV parser.
    """
    counts: dict[str, int] = {}
    within: dict[str, bool] = {}
    for r in block_counts(spark, paths):
        file = unquote(r.file)
        inside = within.get(file, False)
        counts[file] = counts.get(file, 0) + (r.records_within if inside else r.records)
        within[file] = r.open_within if inside else r.open
    single = [path for path in paths if counts.get(path.rsplit("/", 1)[-1], 0) <= 1]
    return counts | (parsed_counts(spark, single) if single else {})


def parsed_counts(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """The same by the CSV parser, which reads each file in one task."""
    records = spark.read.schema("first string").option("multiLine", True).option("escape", '"').csv(paths)
    counts = records.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("records"))
    return {unquote(r.file): r.records for r in counts.collect()}


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dataset: 'unreadable' if any of its files isn't UTF-8, 'empty'
    if none has any bytes, else 'ok' with its records and distinct columns."""
    sizes = csv_files(spark, folder)
    path = lambda file: f"{folder.rstrip('/')}/{file}"
    filled = [file for file, size in sizes.items() if size]
    lines = headers(spark, [path(f) for f in filled]) if filled else {}
    datasets: dict[str, list[str]] = {}
    for file in sorted(sizes):
        datasets.setdefault(dataset_of(file), []).append(file)
    broken = {name for name, files in datasets.items() if not all(lines.get(f, (True,))[0] for f in files)}
    readable = [f for f in filled if dataset_of(f) not in broken]
    records = record_counts(spark, [path(f) for f in readable]) if readable else {}
    rows = []
    for name, files in datasets.items():
        some = [f for f in files if sizes[f]]
        if name in broken or not some:
            rows.append((name, "unreadable" if name in broken else "empty", None, None))
            continue
        columns = {column for f in some for column in next(csv.reader([lines[f][1].removeprefix("﻿")]), [])}
        rows.append((name, "ok", sum(max(records.get(f, 0) - 1, 0) for f in some), len(columns)))
    return spark.createDataFrame(rows, SCHEMA)
