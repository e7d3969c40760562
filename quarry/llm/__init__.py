"""Jobs that prepare text, pages and embeddings for training language models.

Each module holds one operator on DataFrames and the query that applies it to the tables of a
folder. Nothing else in the library imports this package.
"""
