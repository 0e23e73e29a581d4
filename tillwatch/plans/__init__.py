"""Analyses of the order and alert histories, with one package per domain.

Each analysis is a transformation from event rows to a DataFrame. It comes with a query function
taking ``(spark, data_dir)`` that runs it on the tables in a data directory and, for exact
results, an equivalent SQL statement that the tests use as a reference.
"""
