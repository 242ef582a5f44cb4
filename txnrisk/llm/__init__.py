"""Preparation of language-model training data: filtering, deduplication, mixing, tokens, archives.

Each module holds one operator on DataFrames and a thin query of ``(spark, data_folder)``
that applies it to a whole table.
"""
