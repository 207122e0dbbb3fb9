"""Example queries over the campus dataset, each a function of ``(spark, data_dir)``.

They show how to combine the jobs and operators. Queries never modify the dataset: any output is
written to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
are paired with a DuckDB reference query, and the tests compare their results.
"""
