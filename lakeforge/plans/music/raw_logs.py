"""Loads from raw JSON files: typed staging tables, and one log table whose fields may change from day to day."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakeforge.session import prepare, run_together
from lakeforge.sources.readers import read_json_inferred, stage_json_auto, stage_json_paths
from lakeforge.sources.schemas import SONG_RECORDS
from lakeforge.sources.sinks import write_table
from lakeforge.sources.standing import StandingTables

#: Where a log event's JSON object holds the staged columns, in their order.
LOG_PATHS = {
    "artist string": "$.artist",
    "auth string": "$.auth",
    "first_name string": "$.firstName",
    "gender string": "$.gender",
    "item_in_session int": "$.itemInSession",
    "last_name string": "$.lastName",
    "length double": "$.length",
    "level string": "$.level",
    "location string": "$.location",
    "method string": "$.method",
    "page string": "$.page",
    "registration double": "$.registration",
    "session_id bigint": "$.sessionId",
    "song string": "$.song",
    "status int": "$.status",
    "ts bigint": "$.ts",
    "user_agent string": "$.userAgent",
    "user_id int": "$.userId",
}


def music_json_staging_job(
    spark: SparkSession, log_files: str | Sequence[str], song_files: str | Sequence[str], out: str
) -> DataFrame:
    """Stage raw log events and song records under ``out``, every line a row; returns the staged log.

    Log fields are taken by path, song fields by name whatever their case. A
    field that is absent or doesn't fit its column's type is NULL.
    """
    prepare(spark)
    schema = T.StructType.fromDDL(", ".join(LOG_PATHS))
    written = run_together({
        "log": lambda: write_table(stage_json_paths(spark, log_files, list(LOG_PATHS.values()), schema), f"{out}/staging_events"),
        "songs": lambda: write_table(stage_json_auto(spark, song_files, SONG_RECORDS), f"{out}/staging_songs"),
    })
    return spark.read.parquet(written["log"])


# ------------------------------------------------- fields that change by day

#: Types that JSON values are read as, each holding all values of those before it.
WIDENING = [T.LongType(), T.DoubleType(), T.StringType()]


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type for values of both; what has no common type otherwise is text."""
    if a == b:
        return a
    return WIDENING[max(WIDENING.index(t) if t in WIDENING else -1 for t in (a, b))]


def widest(schemas: Sequence[T.StructType]) -> T.StructType:
    """Every field of the schemas in the order first seen, in a type that holds all its values."""
    types: dict[str, T.DataType] = {}
    for field in (field for schema in schemas for field in schema):
        types[field.name] = wider(types.get(field.name, field.dataType), field.dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


class DriftingTable:
    """A table of daily JSON files that later files can widen but never break.

    Each day is stored in the types its file has, and its schema is kept with
    the load. Reading takes all fields seen so far in their widest types, so
    no stored day is written again when a field is added or changes its type.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.tables = StandingTables(spark, root, {})

    def load(self, day: str, files: str | Sequence[str]) -> None:
        """Load one day's files, once."""

        def change() -> dict:
            rows = read_json_inferred(self.tables.spark, files)
            self.tables.schemas["days"] = rows.schema
            self.tables.append("days", rows, day)
            return {"schema": rows.schema.json()}

        self.tables.load_once(day, change)

    def read(self) -> DataFrame:
        """All days in one schema; days that share a schema are one scan."""
        days: dict[str, list[str]] = {}
        for day, report in self.tables.loads.items():
            days.setdefault(report["schema"], []).append(day)
        stored = {text: T.StructType.fromJson(json.loads(text)) for text in days}
        table = widest(list(stored.values()))
        scans = []
        for text, some in days.items():
            self.tables.schemas["days"] = stored[text]
            held = stored[text].fieldNames()
            columns = [(F.col(f.name) if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in table]
            scans.append(self.tables.read("days", some).select(*columns))
        return reduce(DataFrame.unionByName, scans)


def music_log_drift_job(spark: SparkSession, files: Mapping[str, str | Sequence[str]], out: str) -> DataFrame:
    """Load each day's JSON files (``files`` names them by day), earliest first; returns the whole table."""
    prepare(spark)
    log = DriftingTable(spark, out)
    for day in sorted(files):
        log.load(day, files[day])
    return log.read()
