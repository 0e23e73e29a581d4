"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer id column and a text column, by default ``doc_id`` and
``text``. Null text is treated as empty, empty input produces empty output, and other columns are
ignored unless an operator documents otherwise. Nothing else in the library imports this package.
"""
