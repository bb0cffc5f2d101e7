"""Preparation of text for training language models: exact and near duplicates, quality,
secrets, toxicity, token counts, scoring, encoding and source mixing.

Every operator takes a DataFrame of documents and returns a DataFrame. ``queries`` applies
each of them to the ``documents`` table of a folder.
"""
