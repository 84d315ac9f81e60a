"""Operators that turn a raw corpus into training data for a language model.

Each takes a DataFrame of documents with `doc_id` and `text` columns and follows these conventions:

- Null text is treated as an empty string.
- A document is identified by (`doc_id`, `text`). Rows that match on both are duplicates and get the
  same result. Different texts with the same id are separate documents, ordered by a hash of the text.
- Documents are ordered by `doc_id`, nulls last.
- Other columns are never read. An input column with the same name as an output column is overwritten.
- Empty input produces empty output.
"""
