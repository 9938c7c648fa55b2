"""Built-in queries over a folder of the standard tables. Each query is a function that takes (spark, folder).

Queries that write output use a new folder under `spark.checkpoint.dir`. The `*_sql`
modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
