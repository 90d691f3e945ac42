"""Entry points for running each job and report on a directory of exported tables: `query(spark, data_dir)`.

Each query is a thin wrapper connecting that directory to `plans`, `streaming`, `models` and `batch`.
Any writes go to a new directory under `spark.checkpoint.dir`, and the result is returned as a DataFrame.

Where a result can be specified exactly, a constant next to the query holds its reference DuckDB SQL,
written for clarity rather than performance. The tests validate each query against its reference SQL.
"""
