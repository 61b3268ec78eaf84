"""Arrivals domain: monthly arrival records, code dictionaries, airports,
demographics and temperatures to decoded, enriched tables and a star."""
