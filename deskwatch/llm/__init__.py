"""Text corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Operators take rows with ``doc_id`` and ``text``. Unless documented otherwise, they return each input row once with
all its columns, and result columns overwrite input columns of the same name. Null text is treated as empty.
"""
