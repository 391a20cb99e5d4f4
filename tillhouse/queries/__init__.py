"""Jobs and reports, each exposed as a function that takes a Spark session and a directory of Parquet tables.

A query that writes data reads it back and returns it. It never touches the nightly run's lake:
it either creates a new one in the cluster's shared directory, which lasts until the application ends, or
reuses the one set in ``spark.tillhouse.query.lake``. A query that publishes different rows or
dates from the nightly run uses its own warehouse tables.

Each module's ``<module>_sql`` companion defines its expected results in DuckDB SQL, where SQL can express them.
"""
