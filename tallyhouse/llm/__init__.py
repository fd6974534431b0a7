"""Corpus preparation for LLM training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with null or non-unique ids.
- Empty input produces an empty result with the usual schema.
- Operators named ``with_...`` and those that return documents pass extra columns through,
  overwriting any with the same name as an output column. Other operators ignore extra columns.
"""
