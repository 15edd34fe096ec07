"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Documents are keyed by id. Null ids are ignored, and duplicate ids resolve to the greatest text in sort order.
- Null text is treated as empty, and empty input produces empty output.
- Texts are never truncated. Each is read by a single task, which needs memory many times the size of the text.
- Other columns are ignored, so their names cannot collide with output columns.
"""
