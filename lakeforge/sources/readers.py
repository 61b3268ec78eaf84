"""Readers for raw file sets and stored tables.

Every reader returns a lazy DataFrame; filters and projections applied later
reach the file scan (Parquet pushdown and column pruning), so a reader never
selects or filters by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from lakeforge.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a stored table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored input table, read with its declared schema when it has one."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stored table as a stream of its files, at most ``max_files`` in a batch.

    The table is a Parquet file or a folder of them.
    """
    path = table_path(folder, name)
    many = is_folder(spark, path)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet" if many else f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path if many else folder)


def scan_tree(
    spark: SparkSession,
    root: str,
    pattern: str = "*.json",
    fmt: str = "json",
    schema: T.StructType | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read every file under ``root`` at any depth whose name matches ``pattern``.

    One scan lists the whole tree and plans tasks over all files together,
    so many small files are read by a few tasks instead of one job per file.
    ``with_source`` adds the file each row came from.
    """
    reader = (
        spark.read.format(fmt)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """JSON lines against a declared schema; field names match exactly."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """JSON lines in the types of their values (an extra pass over the input).

    Whole numbers give bigint, other numbers double. Fields with values of
    several kinds, or nested ones, give text. Unlike in Spark's own inference
    empty text is text, so it doesn't turn into NULL beside numbers.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.try_parse_json("value").alias("v"))
    found = lines.select(F.schema_of_variant_agg("v")).first()[0]
    fields = T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<"))
    if not isinstance(fields, T.StructType):
        raise ValueError(f"{path} holds no JSON objects")

    def kind(t: T.DataType) -> str:
        if isinstance(t, (T.DecimalType, T.DoubleType)):
            return "double"
        return t.simpleString() if isinstance(t, (T.LongType, T.BooleanType)) else "string"

    return lines.select(*[F.try_variant_get("v", f"$['{f.name}']", kind(f.dataType)).alias(f.name) for f in fields])


def stage_json_paths(
    spark: SparkSession,
    path: str | Sequence[str],
    paths: Sequence[str],
    schema: T.StructType,
) -> DataFrame:
    """Bulk load where the n-th JSON path fills the n-th column of ``schema``.

    Each line is parsed once into a variant; every column is extracted with a
    typed ``try_variant_get`` so a malformed value gives NULL, not a failure.
    """
    if len(paths) != len(schema.fields):
        raise ValueError("one JSON path is needed per schema column")
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = lines.select(F.try_parse_json("value").alias("v"))
    cols = [
        F.try_variant_get("v", json_path, field.dataType.simpleString()).alias(field.name)
        for json_path, field in zip(paths, schema.fields)
    ]
    return parsed.select(*cols)


def stage_json_auto(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType
) -> DataFrame:
    """Bulk load by field name, ignoring case, coercing text to the column type.

    Each line is parsed once into a map of raw values keyed by lower-cased
    field name, so ``userId`` fills ``userid``; the text ``"8"`` becomes the
    integer 8 and unconvertible text becomes NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = F.transform_keys(
        F.from_json("value", "map<string,string>"), lambda k, _: F.lower(k)
    ).alias("fields")
    parsed = lines.select(fields)
    cols = [
        to_type(F.col("fields")[field.name.lower()], field.dataType).alias(field.name)
        for field in schema.fields
    ]
    return parsed.select(*cols)


def to_type(text: Column, data_type: T.DataType) -> Column:
    """Convert text to ``data_type``; integers go through double for '1.5E+3'."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        whole = text.try_cast(data_type)
        via_double = F.round(text.try_cast("double")).try_cast(data_type)
        return F.coalesce(whole, via_double)
    return text.try_cast(data_type)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Headed CSV, comma or semicolon separated, quoted fields, many files.

    Doubled quotes inside a quoted field are one quote (``escape='"'``). An
    unquoted empty field is NULL, a quoted one is empty text. Without a schema
    every column is read as text. Values may hold line breaks; without
    ``line_breaks`` they may not, and large files are read by several tasks.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("nullValue", uuid.uuid4().hex)  # stands for unquoted empty fields, equal to no value
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_code_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless ``code = label`` text files as (dictionary, line_no, line) rows.

    The dictionary is the file's name without its ending, ``line_no`` the
    line's place in the file, from 1.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "").alias("dictionary"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("_file").orderBy("_block", "_at")
    return lines.select("dictionary", F.row_number().over(in_file).cast("int").alias("line_no"), "line")

