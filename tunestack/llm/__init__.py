"""Preparing text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents
(`doc_id`, `text`, further columns are ignored) and returns a DataFrame.
`jobs.py` applies the operators to the tables of a data folder.
Nothing else in the library imports this subpackage.
"""
