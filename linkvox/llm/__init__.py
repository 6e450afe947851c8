"""Operators that turn raw text into training data for language models.

Input documents have the schema `(doc_id long, text string)` plus any extra columns. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated, regardless of length;
- each input row produces one output row, including duplicate rows and rows with a null or non-unique `doc_id`;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, and are overwritten if their name collides with an output column.

Nothing else in the library imports this package.
"""
