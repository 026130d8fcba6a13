"""Operators that turn a corpus into training data for language models.

They take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other columns.
A document is *earlier* than another if its id is smaller. All operators handle edge cases the same way:

- Null text is treated as an empty string. Other columns may be null and may have any name; an input
  column with the same name as an output column is overwritten.
- An empty input produces an empty result with the usual schema.
- Text is never truncated. A task needs memory in proportion to its longest text.
- Row-wise operators return one result per row, regardless of its id.
- Operators that compare documents first apply ``corpus.deduplicate_by_doc_id`` to keep one row per id.
  A row with a null id cannot be referenced, so it is passed through unchanged and never compared.
"""
