"""Operators for preparing text corpora: filtering, de-duplication, mixing and sharding.

Every module holds one operator with its general interface and a query
function ``(spark, tables_dir)`` that applies it to a whole table.
Nothing outside this package imports it.
"""
