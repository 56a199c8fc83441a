"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to a folder of Parquet tables.  Texts are always processed whole, null
texts count as empty, and per-document results carry the integer document id.
"""
