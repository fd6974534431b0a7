"""Common queries, each using one building block, as starting points for your own reports.

Every recipe takes a Spark session and a directory of tables. Each is paired with an equivalent
DuckDB query, so SQL users can look up the Spark version. To run one of these SQL queries,
pass it through ``tallyhouse.definitions.prepend_dependency_ctes`` first.
"""
