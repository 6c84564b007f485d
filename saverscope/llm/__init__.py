"""Operators that turn a table of documents into training data for language models.

A document is a row with a `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- a null `doc_id` is a valid id and sorts last;
- every input row is processed, including duplicates, and empty input produces empty output;
- other columns pass through, except that a column added by the operator replaces any existing
  column of the same name.
"""
