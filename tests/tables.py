"""Helpers that write small invented input tables in the library's layout."""

from __future__ import annotations

import os
import tempfile

from lakeforge.sources import schemas


def log_row(**values):
    """An activity-log event with every field present; made up for tests."""
    row = {
        "artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
        "lastName": "Lee", "length": None, "level": "free", "location": "Town, ST", "method": "PUT",
        "page": "NextSong", "registration": 1.5e12, "sessionId": 1, "song": None, "status": 200,
        "ts": 1541030000000, "userAgent": "agent", "userId": "1",
    }
    row.update(values)
    return tuple(row[f.name] for f in schemas.LISTEN_LOG.fields)


def song_row(**values):
    """A song record; made up for tests."""
    row = {
        "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
        "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Tune",
        "duration": 200.0, "year": 0,
    }
    row.update(values)
    return tuple(row[f.name] for f in schemas.SONG_RECORDS.fields)


def arrival_row(**values):
    """An arrival record; made up for tests."""
    row = {f.name: None for f in schemas.I94_ARRIVALS.fields}
    row.update(
        cicid=1.0, i94yr=2016.0, i94mon=4.0, i94cit=101.0, i94res=101.0, i94port="AAA", arrdate=20545.0,
        i94mode=1.0, i94addr="QV", depdate=20550.0, i94bir=30.0, i94visa=2.0, count=1.0, biryear=1986.0,
        gender="F", visatype="B2", admnum=1.0, entdepa="A", entdepd="D", entdepu="U", matflag="M",
    )
    row.update(values)
    return tuple(row[f.name] for f in schemas.I94_ARRIVALS.fields)


# Code dictionary lines in the shapes of the five files; made up for tests.
CODE_LINES = [
    ("i94addrl", 1, "\t'QV'='QUIVER'"),
    ("i94addrl", 2, "\t'DC'='DISTRICT'"),
    ("i94addrl", 3, "\t'99'='OTHER CODES' ;"),
    ("i94addrl", 4, ""),
    ("i94cntyl", 1, "   101 =  'ALPHALAND'"),
    ("i94cntyl", 2, "   102 = 'INVALID: NOWHERE'"),
    ("i94prtl", 1, "   'AAA'\t=\t'ALPHA CITY, QV   '"),
    ("i94prtl", 2, "   '5KE'\t=\t'KETCH, QV'"),
    ("i94prtl", 3, "   'BPS'\t=\t'BORDER, QV (BPS)'"),
    ("i94prtl", 4, "   'TWO'\t=\t'TWIN, FALLS, QV '"),
    ("i94prtl", 5, "   'WAS'\t=\t'WASHINGTON DC'"),
    ("i94prtl", 6, "   'NOP'\t=\t'NOWHERE TOWN'"),
    ("i94model", 1, "\t1 = 'Air'"),
    ("i94model", 2, "\t2 = 'Sea'"),
    ("i94model", 3, "\t9 = 'Not reported'"),
    ("i94visa", 1, "   1 = Business"),
    ("i94visa", 2, "   2 = Pleasure"),
]


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    folder = folder or tempfile.mkdtemp(prefix="tables-", dir=os.path.dirname(spark.conf.get("spark.checkpoint.dir")))
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.TABLES[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
