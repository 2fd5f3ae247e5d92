"""End-to-end jobs over a data folder.

Each public job takes ``(spark, folder)``, reads the project's tables from the
folder and returns the result as a lazy DataFrame. Jobs with side outputs
(reports, targeting lists, lake files) have a ``run_*`` variant that writes
them to a given folder. Module-level ``*_SQL`` constants state, in DuckDB SQL
over views named like the tables, what a job returns; the tests compare the
job with them.
"""
