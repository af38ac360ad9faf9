"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, score and mix it.

Every operator takes documents with ``doc_id`` and ``text`` columns, and follows these rules:

* Null text is treated as empty. Each text is loaded in full, so it must fit in task memory.
* Empty input produces empty output. Columns that an operator doesn't use are ignored, regardless of their names.
* Rows with the same ``doc_id`` are duplicates of one document and get the same result.
* Rows with a null ``doc_id`` are excluded from cross-document comparisons and pass through unchanged.
"""
