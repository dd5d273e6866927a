"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator over DataFrames: quality scoring and rules, near-duplicate
and shared-passage detection, secret scanning, source mixing, tokenising, chat formatting,
URL filtering and nearest-neighbour search.  ``vigil.llm.jobs`` applies them to a folder of
tables.
"""
