"""Operators that prepare text corpora for language-model training.

Every job is a function of (spark, root) over the tables `documents`, `benchmark`, `labels`,
`pages`, `embeddings` and `conversations`; the operators beneath take DataFrames and can be used alone.
A null text counts as an empty one throughout.
"""
