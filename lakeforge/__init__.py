"""lakeforge: DataFrame operators and table builds for two analytics domains.

The library turns raw song records, activity logs, daily event exports,
arrival records, code dictionaries, airports, demographics and temperatures
into star schemas, query-shaped lookup tables, profiles and quality reports.
Every transform is a plain function from DataFrames to a DataFrame, so
Catalyst sees one declarative plan per job; paths are always parameters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
