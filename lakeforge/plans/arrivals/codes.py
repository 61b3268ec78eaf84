"""Code dictionaries: headerless ``code = label`` lines to lookup tables.

All five files arrive as rows of (dictionary, line_no, line). Each line is
split at its first '='; empty lines and lines without '=' give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.functions.columns import (
    ALPHANUMERICS,
    CAPITALS_AND_DIGITS,
    LETTERS,
    clean_label,
    collapse_invalid,
    keep_chars,
    split_item,
    strip_outer,
)
from lakeforge.session import prepare
from lakeforge.sources.readers import read_table

# Dictionary names as they appear in the ``dictionary`` column.
STATES = "i94addrl"
COUNTRIES = "i94cntyl"
PORTS = "i94prtl"
MODES = "i94model"
VISAS = "i94visa"


def code_pairs(lines: DataFrame, dictionary: str) -> DataFrame:
    """(line_no, code_text, label_text) of one dictionary's non-empty lines."""
    rows = lines.where((F.col("dictionary") == dictionary) & (F.instr("line", "=") > 0))
    return rows.select(
        "line_no",
        F.substring_index("line", "=", 1).alias("code_text"),
        F.expr("substring(line, instr(line, '=') + 1)").alias("label_text"),
    )


def state_codes(lines: DataFrame) -> DataFrame:
    """US state codes: code reduced to A-Z and 0-9, label unquoted and trimmed."""
    pairs = code_pairs(lines, STATES)
    return pairs.select(
        keep_chars("code_text", CAPITALS_AND_DIGITS).alias("state_code"),
        clean_label("label_text").alias("state_name"),
    )


def country_codes(lines: DataFrame) -> DataFrame:
    """Country codes as int; junk labels folded to 'INVALID' and kept."""
    pairs = code_pairs(lines, COUNTRIES)
    return pairs.select(
        strip_outer("code_text").try_cast("int").alias("country_code"),
        collapse_invalid(clean_label("label_text")).alias("country_name"),
    )


def _state_token(label: Column) -> Column:
    """The label's last word of exactly two capitals, ignoring a trailing
    parenthesised suffix such as '(BPS)'; words split on spaces and commas."""
    core = F.regexp_replace(label, r"\s*\([^)]*\)\s*$", "")
    words = F.split(core, "[ ,]+")
    two_caps = F.filter(words, lambda w: w.rlike("^[A-Z]{2}$"))
    return F.try_element_at(two_caps, F.lit(-1))


def port_labels(lines: DataFrame) -> DataFrame:
    """Every port line: code (A-Z, 0-9 kept), cleaned label, city and state token."""
    pairs = code_pairs(lines, PORTS)
    parsed = pairs.select(
        keep_chars("code_text", CAPITALS_AND_DIGITS).alias("port_code"),
        clean_label("label_text").alias("label"),
    ).withColumn("state_token", _state_token(F.col("label")))
    # Without a comma the city is the label minus its last state token.
    last_token_removed = F.when(
        F.col("state_token").isNotNull(),
        F.regexp_replace(
            F.col("label"), F.concat(F.lit("^(.*)\\b"), F.col("state_token"), F.lit("\\b")), "$1"
        ),
    ).otherwise(F.col("label"))
    city = F.when(
        F.instr("label", ",") > 0, F.trim(F.substring_index("label", ",", 1))
    ).otherwise(F.trim(last_token_removed))
    return parsed.withColumn("city", city)


def port_labels_split(lines: DataFrame) -> DataFrame:
    """Port lines parsed by a plain split: the code keeps capitals only and
    the state is the label's second comma-separated field reduced to
    capitals. Digit codes lose their digits, and labels with a suffix, two
    commas or no comma yield no known state."""
    pairs = code_pairs(lines, PORTS)
    label = clean_label("label_text")
    return pairs.select(
        keep_chars("code_text", "A-Z").alias("port_code"),
        label.alias("label"),
        F.trim(split_item(label, ",", 0)).alias("city"),
        keep_chars(F.trim(split_item(label, ",", 1)), "A-Z").alias("state_token"),
    )


def port_codes(lines: DataFrame, states: DataFrame | None = None, parse: str = "token") -> DataFrame:
    """Ports with city and US state, kept when the state token is a known state.

    ``parse="token"`` (default) keeps digits in codes and takes the last
    two-capital word before any suffix as the state; ``parse="split"`` uses
    the plain comma split of ``port_labels_split``.
    """
    if states is None:
        states = state_codes(lines)
    if parse == "token":
        ports = port_labels(lines)
    elif parse == "split":
        ports = port_labels_split(lines)
    else:
        raise ValueError(f"unknown port parse {parse!r}; use 'token' or 'split'")
    known = states.select(F.col("state_code").alias("state_token"), "state_name")
    return ports.join(known, "state_token").select(
        "port_code", "city", F.col("state_token").alias("state_code"), "state_name"
    )


def mode_codes(lines: DataFrame) -> DataFrame:
    """Travel modes: code as int, label reduced to letters ('Notreported')."""
    pairs = code_pairs(lines, MODES)
    return pairs.select(
        strip_outer("code_text").try_cast("int").alias("mode_code"),
        keep_chars("label_text", LETTERS).alias("mode"),
    )


def visa_codes(lines: DataFrame) -> DataFrame:
    """Visa categories: code as int, label reduced to letters and digits."""
    pairs = code_pairs(lines, VISAS)
    return pairs.select(
        strip_outer("code_text").try_cast("int").alias("visa_code"),
        keep_chars("label_text", ALPHANUMERICS).alias("visa"),
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "code_lines")


def run_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return state_codes(_lines(spark, folder))


def run_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return country_codes(_lines(spark, folder))


def run_port_codes(spark: SparkSession, folder: str) -> DataFrame:
    return port_codes(_lines(spark, folder))


def run_mode_codes(spark: SparkSession, folder: str) -> DataFrame:
    return mode_codes(_lines(spark, folder))


def run_visa_codes(spark: SparkSession, folder: str) -> DataFrame:
    return visa_codes(_lines(spark, folder))


# ------------------------------------------------ plain-SQL statements (DuckDB)

# Text before / after the first '=' of a dictionary line.
_BEFORE = "split_part(line, '=', 1)"
_AFTER = "substr(line, strpos(line, '=') + 1)"
_STRIP = "regexp_replace({}, '^[ \\t]+|[ \\t]+$', '', 'g')"
_CLEAN = _STRIP.format(f"replace({_AFTER}, '''', '')")


def _lines_of(dictionary: str) -> str:
    return f"code_lines WHERE dictionary = '{dictionary}' AND strpos(line, '=') > 0"


STATE_CODES_SQL = f"""
SELECT regexp_replace({_BEFORE}, '[^A-Z0-9]', '', 'g') AS state_code,
       {_CLEAN} AS state_name
FROM {_lines_of(STATES)}
"""

COUNTRY_CODES_SQL = f"""
SELECT TRY_CAST({_STRIP.format(_BEFORE)} AS INTEGER) AS country_code,
       CASE WHEN regexp_matches(n, '^(INVALID|Collapsed|No Country)') THEN 'INVALID' ELSE n END AS country_name
FROM (SELECT line, {_CLEAN} AS n FROM {_lines_of(COUNTRIES)})
"""

PORT_CODES_SQL = f"""
WITH states AS ({STATE_CODES_SQL}),
labels AS (
  SELECT regexp_replace({_BEFORE}, '[^A-Z0-9]', '', 'g') AS port_code, {_CLEAN} AS label
  FROM {_lines_of(PORTS)}
),
tokens AS (
  SELECT port_code, label,
         list_filter(regexp_split_to_array(regexp_replace(label, '\\s*\\([^)]*\\)\\s*$', ''), '[ ,]+'),
                     lambda w: regexp_full_match(w, '[A-Z]{{2}}'))[-1] AS state_token
  FROM labels
)
SELECT t.port_code,
       CASE WHEN strpos(t.label, ',') > 0 THEN trim(split_part(t.label, ',', 1))
            ELSE trim(regexp_replace(t.label, '^(.*)\\b' || t.state_token || '\\b', '\\1')) END AS city,
       t.state_token AS state_code,
       s.state_name
FROM tokens t JOIN states s ON s.state_code = t.state_token
"""

MODE_CODES_SQL = f"""
SELECT TRY_CAST({_STRIP.format(_BEFORE)} AS INTEGER) AS mode_code,
       regexp_replace({_AFTER}, '[^A-Za-z]', '', 'g') AS mode
FROM {_lines_of(MODES)}
"""

VISA_CODES_SQL = f"""
SELECT TRY_CAST({_STRIP.format(_BEFORE)} AS INTEGER) AS visa_code,
       regexp_replace({_AFTER}, '[^A-Za-z0-9]', '', 'g') AS visa
FROM {_lines_of(VISAS)}
"""
