"""Named queries, grouped by subject. Each takes `(spark, data_dir)` and returns a DataFrame.

A query runs one configuration of the operators and jobs on the datasets in `data_dir`. Queries
that write tables or files use a new scratch warehouse and return the data read back from it.
Queries with a SQL equivalent have an accompanying `.sql` file; see `ratemill.plans.sql`.
"""
