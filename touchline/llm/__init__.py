"""Operators that turn a table of documents into training data for a language model.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and handles edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Every row is a document, even if its ``doc_id`` is null or duplicated. A repeated row is a duplicate document.
* Extra columns, regardless of name, are ignored by operators that report on documents and
  passed through unchanged by operators that return the documents themselves.
* Empty input produces an empty result with the same output schema.
"""
