"""Music domain: song catalog and activity log to a star schema, lookup
tables and play reports."""
