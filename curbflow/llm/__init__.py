"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns one row per
input row, with its result columns added. Other columns pass through, but are overwritten by result columns of the
same name. Null text is treated as an empty string, and empty input produces empty output.

Corpus-wide operators scan their input more than once, so pass them materialized tables.
"""
