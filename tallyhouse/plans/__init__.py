"""Reports and jobs, one package per business domain.

In each package the transformations take and return DataFrames, and ``queries`` runs them on a
directory of Parquet tables. The adjacent ``sql`` directory holds the equivalent plain SQL queries.
"""
