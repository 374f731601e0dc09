"""Operators for preparing text corpora: filters, extraction, de-duplication, classification and tokens.

Every module holds one operator with a general interface on DataFrames, and a
ready-made job of ``(spark, folder)`` that applies it to a folder of tables.
"""
