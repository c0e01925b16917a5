"""Built-in queries over a warehouse folder; each takes ``(spark, warehouse)``.

Queries that write data also accept an output location, which defaults to a new folder under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with the equivalent queries
in DuckDB SQL, which the tests use as an independent reference implementation.
"""
