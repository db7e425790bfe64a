"""Built-in queries over the warehouse tables, each a function of `(spark, folder)`.

Queries run the operators and jobs on the tables in `folder` with default settings. Those that
write output use a new folder under `spark.checkpoint.dir` and return the data read back from it.
To choose the output folder, call the job in `liftwise.plans` or `liftwise.streaming` instead.

The `*_sql` modules provide reference implementations in plain DuckDB SQL, not optimised for
scale. The tests compare each query's result with its reference SQL.
"""
