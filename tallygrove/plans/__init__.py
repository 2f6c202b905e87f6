"""Named queries over a data directory.

Every public function in this package's modules takes a SparkSession and a directory containing the tables in
``schemas.TABLE_SCHEMAS``, and returns a DataFrame. Queries that run a job or a stream write to scratch space, which
lasts for the lifetime of the application; call the job directly to keep its output.

Where a query has an exact result, the ``<QUERY>_SQL`` constant below it is an independent reference
implementation in DuckDB SQL. The tests compare the two results.
"""
