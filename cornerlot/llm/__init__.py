"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenisation and packing.

Operators take and return DataFrames. Document operators read ``doc_id`` (an integer) and ``text``.
NULL text is treated as empty, other columns may have any name, and an output column overwrites an input
column of the same name. Nothing else in the library depends on this package.
"""
