"""Column-to-Column helpers; every one is a built-in Spark expression (no Python UDFs)."""
