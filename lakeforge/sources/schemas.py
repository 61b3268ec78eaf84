"""Declared schemas of the raw inputs.

Reading with a declared schema avoids an inference pass over every file and
pins column types, so a field that is missing in one file reads as NULL
instead of changing the table's type.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Type names used in the flat schemas below.
_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat schema from 'name TYPE, …' text (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


# One song file's record per row.
SONG_RECORDS = _struct(
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, "
    "artist_longitude DOUBLE, artist_location STRING, artist_name STRING, "
    "song_id STRING, title STRING, duration DOUBLE, year INT"
)

# The activity log: one JSON event per line; field names are case-sensitive.
LISTEN_LOG = _struct(
    "artist STRING, auth STRING, firstName STRING, gender STRING, "
    "itemInSession INT, lastName STRING, length DOUBLE, level STRING, "
    "location STRING, method STRING, page STRING, registration DOUBLE, "
    "sessionId BIGINT, song STRING, status INT, ts BIGINT, userAgent STRING, "
    "userId STRING"
)

# Daily event exports read from CSV: every column is text.
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV_ROWS = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_CSV_COLUMNS]
)

# Monthly arrival records; numbers arrive as doubles from the source format.
I94_ARRIVALS = _struct(
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, "
    "i94port STRING, arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, "
    "depdate DOUBLE, i94bir DOUBLE, i94visa DOUBLE, count DOUBLE, "
    "dtadfile STRING, visapost STRING, occup STRING, entdepa STRING, "
    "entdepd STRING, entdepu STRING, matflag STRING, biryear DOUBLE, "
    "dtaddto STRING, gender STRING, insnum STRING, airline STRING, "
    "admnum DOUBLE, fltno STRING, visatype STRING"
)

# The five code dictionaries, one raw text line per row.
CODE_LINES = _struct("dictionary STRING, line_no INT, line STRING")

AIRPORT_ROWS = _struct(
    "ident STRING, type STRING, name STRING, elevation_ft INT, "
    "continent STRING, iso_country STRING, iso_region STRING, "
    "municipality STRING, gps_code STRING, iata_code STRING, "
    "local_code STRING, coordinates STRING"
)

CITY_DEMOGRAPHICS = _struct(
    "city_name STRING, state_name STRING, median_age DOUBLE, "
    "male_population BIGINT, female_population BIGINT, "
    "total_population BIGINT, number_of_veterans BIGINT, foreign_born BIGINT, "
    "average_household_size DOUBLE, state_code STRING, race STRING, "
    "race_count BIGINT"
)

CITY_TEMPERATURES = _struct(
    "dt DATE, AverageTemperature DOUBLE, AverageTemperatureUncertainty DOUBLE, "
    "City STRING, Country STRING, Latitude STRING, Longitude STRING"
)

TABLES = {
    "song_records": SONG_RECORDS,
    "listen_log": LISTEN_LOG,
    "event_csv_rows": EVENT_CSV_ROWS,
    "i94_arrivals": I94_ARRIVALS,
    "code_lines": CODE_LINES,
    "airport_rows": AIRPORT_ROWS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "city_temperatures": CITY_TEMPERATURES,
}
