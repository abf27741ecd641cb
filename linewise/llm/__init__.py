"""Preparation of training text for language models.

Operators over tables of documents, embeddings and conversations: cleaning,
deduplication, scoring, mixing, packing and formatting. Every operator takes
and returns DataFrames; a document is identified by its ``doc_id``.
"""
