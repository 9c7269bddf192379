"""Entry points for the jobs and reports: functions that take `(spark, folder)` and return a DataFrame.

`folder` holds the input tables described in `tillhouse.inputs`. Queries that persist tables write them to a
new warehouse under `spark.checkpoint.dir` and read the result back from there.

Most queries have an independent reference implementation in DuckDB SQL; the tests compare the two results.
"""
