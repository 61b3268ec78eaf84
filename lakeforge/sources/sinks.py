"""Writers for the produced tables.

Writes are whole-table replacements or period replacements, so a rerun of a
job leaves the same table behind instead of appending the rows again.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.sources.readers import table_exists


# Every table written here carries this (empty) marker file; a replacing
# write only ever replaces a folder that has it, so data this library did not
# write is never deleted. Readers skip files whose names start with "_".
OWNED_MARKER = "_lakeforge_table"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def claim(spark: SparkSession, path: str) -> None:
    """Allow a replacing write to ``path`` only if it is absent or ours."""
    if table_exists(spark, path) and not table_exists(spark, f"{path.rstrip('/')}/{OWNED_MARKER}"):
        raise ValueError(f"{path} exists and was not written by this library; not replacing it")


def mark(spark: SparkSession, path: str) -> None:
    """Leave the ownership marker in a table folder just written."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/{OWNED_MARKER}")
    if not fs.exists(p):
        fs.create(p, True).close()


def write_table(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path`` with ``df``."""
    claim(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    mark(df.sparkSession, path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    spread: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    tasks: int | None = None,
) -> str:
    """Replace a directory-partitioned Parquet table.

    By default rows are rebalanced on the partition columns: adaptive
    execution packs small directories together and splits a large one (say,
    the month that holds most plays) over several tasks and files, so no
    single task writes a whole directory of a big table. With ``tasks`` the
    rows are hashed on the partition columns (and ``spread``) into exactly
    that many tasks instead; that suits layouts of many tiny directories,
    which cost per file rather than per byte and must still be written in
    parallel.
    """
    cols = [F.col(c) for c in [*by, *spread]]
    if tasks is not None:
        clustered = df.repartition(tasks, *cols)
    elif cols:
        clustered = df.hint("rebalance", *cols)
    else:
        clustered = df
    if sort_by:
        clustered = clustered.sortWithinPartitions(*by, *sort_by)
    claim(df.sparkSession, path)
    clustered.write.mode("overwrite").partitionBy(*by).parquet(path)
    mark(df.sparkSession, path)
    return path


def folder_of(by: Sequence[str], values: Sequence[str | None]) -> str:
    """The folder below a table that Spark reads as these values of its partition columns."""
    escaped = [re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", v or "") for v in values]
    return "/".join(f"{c}={v or '__HIVE_DEFAULT_PARTITION__'}" for c, v in zip(by, escaped, strict=True))


def write_small_folders(df: DataFrame, path: str, by: Sequence[str], tasks: int) -> int:
    """Replace a directory-partitioned Parquet table of very many small folders; returns its number of rows.

    On a ``file:`` path, Hadoop starts a process for each file that it makes,
    which takes far longer than writing a few rows. There the tasks write the
    folders' files themselves, one for each folder, with checksums in their
    pages. A file gets its name when it is whole, so a task that runs again
    replaces its files. The rows are counted from the files as written.
    """
    spark = df.sparkSession
    fs, place = _fs_path(spark, path)
    if fs.getUri().getScheme() != "file":
        return spark.read.parquet(write_partitioned(df, path, by, tasks=tasks)).count()
    claim(spark, path)
    df.limit(0).write.mode("overwrite").partitionBy(*by).parquet(path)
    mark(spark, path)
    root = fs.makeQualified(place).toUri().getPath()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        unfinished = f"_{uuid.uuid4().hex}"
        key = folder = writer = None
        rows = 0

        def finish() -> int:
            writer.close()
            os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")
            return pq.read_metadata(f"{folder}/{name}").num_rows

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            data = pa.Table.from_batches([batch]).drop_columns([batch.schema.names[0]])
            borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if start == end:
                    continue
                if keys[start] != key:
                    rows += finish() if writer else 0
                    key = keys[start]
                    folder = f"{root}/{folder_of(by, json.loads(key))}"
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(f"{folder}/{unfinished}", data.schema, write_page_checksum=True)
                writer.write_table(data.slice(start, end - start))
        rows += finish() if writer else 0
        yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int64())})

    # Empty text and NULL share a folder, as with Spark's own writer.
    values = F.to_json(F.array(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in by]))
    rows = df.select(values.alias("_folder"), *[c for c in df.columns if c not in by])
    clustered = rows.repartition(tasks, "_folder").sortWithinPartitions("_folder")
    return clustered.mapInArrow(write, "rows long").agg(F.sum("rows")).first()[0] or 0


def write_and_reload(df: DataFrame, path: str, by: Sequence[str] = (), **options) -> DataFrame:
    """Write ``df`` (partitioned by ``by`` if given) and return the stored table
    read back with ``df``'s column order and types (partition values would
    otherwise come back last and with inferred types)."""
    if by:
        write_partitioned(df, path, by, **options)
    else:
        write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_period(df: DataFrame, path: str, by: str | Sequence[str]) -> str:
    """Write the periods in ``df`` to a table partitioned by the column or columns ``by``.

    Only the periods present in ``df`` are replaced (dynamic partition
    overwrite), so writing a period again gives the same table. Rows are
    rebalanced on the period, so a large one is written by several tasks.
    """
    by = [by] if isinstance(by, str) else list(by)
    claim(df.sparkSession, path)
    writer = df.hint("rebalance", *map(F.col, by)).write.partitionBy(*by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    mark(df.sparkSession, path)
    return path


def replace_period(df: DataFrame, path: str, period_col: str, period: str) -> str:
    """Make ``df`` the rows of one period of a table partitioned by ``period_col``.

    The period's folder is replaced as such, so a period that has become
    empty keeps none of its old rows. Other periods stay untouched.
    """
    claim(df.sparkSession, path)
    rows = df.where(F.col(period_col) == period).drop(period_col)
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{period_col}={period}")
    mark(df.sparkSession, path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Headed UTF-8 CSV with every value quoted and quotes doubled.

    A NULL is an unquoted empty field, which no value can be, so empty text
    stays apart from it. Values are written exactly as they are, line breaks
    and outer spaces included. The rows are written in parallel as one
    dataset with a header in each file. A table needs two columns or more, as
    readers skip the empty line of a single NULL.
    """
    def field(text: Column) -> Column:
        return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))

    claim(df.sparkSession, path)
    header = F.concat_ws(",", *[field(F.lit(c)) for c in df.columns])
    line = F.concat_ws(",", *[field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    # The low 33 bits number a task's rows, and each task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    df.select(F.when(first, F.concat_ws("\n", header, line)).otherwise(line)).write.mode("overwrite").text(path)
    mark(df.sparkSession, path)
    return path


# Namespaces created by this process; only these may be dropped again.
_CREATED_NAMESPACES: set[str] = set()


def reset_namespace(
    spark: SparkSession, namespace: str, drop: bool = False, location: str | None = None
) -> None:
    """Create a database for a job's tables, or (with ``drop``) remove it.

    Recreating or dropping is only done for a namespace this process created;
    an existing namespace made elsewhere is never dropped (an error is raised
    instead), so a job cannot delete tables it does not own.
    """
    exists = spark.catalog.databaseExists(namespace)
    if exists and namespace not in _CREATED_NAMESPACES:
        raise ValueError(f"namespace {namespace!r} exists and was not created by this job; choose another name")
    if exists:
        spark.sql(f"DROP DATABASE `{namespace}` CASCADE")
        _CREATED_NAMESPACES.discard(namespace)
    if drop:
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE `{namespace}`{where}")
    _CREATED_NAMESPACES.add(namespace)

