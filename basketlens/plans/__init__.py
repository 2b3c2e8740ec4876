"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data also accept an ``output`` directory. If it is omitted, they write to a new scratch
directory that exists for the lifetime of the application.
"""
