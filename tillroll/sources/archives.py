"""ZIP archives of raw CSV files, unpacked in parallel on the executors.

`binaryFile` lists the archives and hands each to a task; `mapInPandas`
opens it with `zipfile` and parses its members with the `csv` module, so the
work scales with the number of archives. A ZIP cannot be split, and one
archive is one binary value, so a single archive must stay below 2 GB.
A missing or corrupt archive fails the job.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.raw import RAW_DATASETS, conform_declared_types, dataset_path, map_null_tokens

# The task functions below use only the standard library and pandas; ship
# them by value so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 10_000  # rows handed to Spark at once
MEMBER_SCHEMA = "archive string, member string, row_count bigint, column_count int"


def _archives(spark: SparkSession, archive_glob: str | list[str]) -> DataFrame:
    return (spark.read.format("binaryFile").load(archive_glob)
            .select(F.col("path").alias("archive"), "content"))


def _records(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[list[str]]:
    """CSV records of a UTF-8 member: quoted newlines stay inside a field,
    doubled quotes unescape, blank lines are skipped. The member is unpacked
    as it is read, so it never lies in memory as a whole."""
    with archive.open(info) as member, io.TextIOWrapper(member, encoding="utf-8-sig", newline="") as text:
        for record in csv.reader(text):
            if record:
                yield record


def _member_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for archive, content in zip(batch["archive"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    records = _records(zf, info)
                    header = next(records, [])
                    rows = sum(1 for _ in records)
                    out.append((archive, info.filename, rows, len(header)))
        yield pd.DataFrame(out, columns=["archive", "member", "row_count", "column_count"])


def archive_members(spark: SparkSession, archive_glob: str) -> DataFrame:
    """(archive, member, row_count, column_count) for every CSV member."""
    return _archives(spark, archive_glob).mapInPandas(_member_counts, MEMBER_SCHEMA)


def unpack_archives(spark: SparkSession, archive_glob: str, raw_dir: str) -> list[str]:
    """Write the raw datasets found in archives to `raw_dir`, as the loads read
    them; returns their names. A member belongs to the dataset it is named for."""
    members: dict[str, set[str]] = {}
    for row in archive_members(spark, archive_glob).select("archive", "member").collect():
        members.setdefault(row.member.rsplit("/", 1)[-1], set()).add(row.archive)
    found = [name for name in RAW_DATASETS if f"{name}.csv" in members]
    for name in found:
        spec = RAW_DATASETS[name]
        rows = member_table(spark, sorted(members[f"{name}.csv"]), f"{name}.csv", spec.column_names)
        conform_declared_types(map_null_tokens(rows), spec).write.parquet(dataset_path(raw_dir, name))
    return found


def member_table(spark: SparkSession, archive_glob: str | list[str], member: str,
                 columns: Sequence[str]) -> DataFrame:
    """The rows of every member named `member`, as text columns by header name;
    columns a member lacks are NULL."""
    columns = list(columns)
    schema = ", ".join(f"`{c}` string" for c in columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.filename.rsplit("/", 1)[-1] != member:
                            continue
                        records = _records(zf, info)
                        header = [h.strip().lower().replace(" ", "_").replace("-", "_") for h in next(records, [])]
                        index = {h: i for i, h in enumerate(header)}
                        rows = ([r[index[c]] if c in index and index[c] < len(r) else None
                                 for c in columns] for r in records)
                        while chunk := list(itertools.islice(rows, CHUNK_ROWS)):
                            yield pd.DataFrame(chunk, columns=columns, dtype=object)

    return _archives(spark, archive_glob).mapInPandas(parse, schema)
