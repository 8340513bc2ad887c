"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Every operator processes all rows without truncating
text, treats null text as an empty string, and returns an empty result for empty input.
"""
