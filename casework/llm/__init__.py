"""Operators that prepare text corpora, embeddings and crawled pages for model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
