"""Preparing text corpora for model training: scoring, deduplicating, decontaminating,
redacting, tokenizing, sharding and packing documents, and searching embeddings.

Every operator takes and returns DataFrames. Documents have a ``doc_id`` and a ``text``; other
columns are carried or ignored. Nothing else in ``salesrecon`` imports this package. Operators
that run Python on executors need this package on the executors' path (``--py-files``).
"""
