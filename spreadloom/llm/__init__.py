"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and binary output.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Both are nullable and duplicate
rows are allowed; each operator documents how it handles them. Operators that add columns overwrite any with the same
name and preserve the rest. Empty input produces empty output. Nothing else in the library depends on this package.
"""
