"""Preparing text corpora for training language models.

Each module holds one operation on documents, pages, conversations or vectors;
``jobs`` binds them to the tables of a data folder.
"""
