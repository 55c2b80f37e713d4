"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` and ``text`` columns and share these conventions: null text
is treated as empty; rows with a null ``doc_id`` are dropped; rows with the same ID are treated as
duplicates; other columns are ignored regardless of name; and empty input produces empty output.
Texts are always processed in full.
"""
