"""Column functions: native Spark expressions used by the table builds."""
