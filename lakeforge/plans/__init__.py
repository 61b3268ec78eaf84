"""Table builds and queries of the music and arrivals domains.

Where a query's result can be stated in plain SQL, its module carries that
statement as a constant named ``<QUERY>_SQL`` (DuckDB dialect, over the raw
input tables as views of the same names); tests run it on DuckDB and compare
it with the Spark result.
"""
