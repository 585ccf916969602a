"""Operators for preparing language-model training corpora.

They work on tables of documents, web pages, labels and benchmark items. Nothing else in
brewlens depends on them.
"""
