"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction and tokenization.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame. Per-document operators add columns to it,
overwriting any with the same name. Operators that compare documents return a separate DataFrame.
"""
