"""Named queries. Each takes a SparkSession and the directory containing the case tables.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries that SQL
can express; the tests compare their results.
"""
