"""Built-in jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take a warehouse. Rerunning with the same warehouse resumes from its
stored state; if none is given, a new one is created under ``spark.checkpoint.dir``. Input files are
never modified. The ``.sql`` file named after a job defines its expected result in DuckDB SQL.
"""
