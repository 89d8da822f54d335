"""martline: DataFrame operators and jobs for a bank warehouse and its neighbouring feeds.

Subpackages: `functions` (column expressions), `operators` (DataFrame
operators), `sources` (files, catalog tables, JDBC, generators), `plans`
(the queries and the warehouse pipeline) and `streaming` (jobs over a
landing folder). Everything runs on Spark's public DataFrame, SQL and
Structured Streaming APIs.
"""
