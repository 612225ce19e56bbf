"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operation over a table of documents, pages or vectors;
``jobs`` applies them to the tables of a data folder.
"""
