"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenization.

Operators read the ``doc_id`` and ``text`` columns by default. An output column replaces any input column
with the same name; all other input columns pass through unchanged.
"""
