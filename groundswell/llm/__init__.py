"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator says otherwise, null text is treated as an
empty string, duplicate rows are treated as separate documents, and empty input produces an empty result. Other
columns are ignored, or overwritten if they share a name with an output column.
"""
