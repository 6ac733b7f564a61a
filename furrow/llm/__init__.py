"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
operators handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- ``doc_id`` may be null or duplicated. Every input row gets its own result, including duplicates.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns to their input overwrite any
  existing columns with the same name.
"""
