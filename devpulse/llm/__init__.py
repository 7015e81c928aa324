"""Operators that prepare text for training language models.

Deduplication, filters, scans, sharding and packing over tables of documents,
pages and embeddings.  Nothing outside this subpackage imports it.
"""
