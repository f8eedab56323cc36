"""Preparing text for language-model training: filtering, deduplication, scanning, scoring, packing and archiving.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Null text is treated as empty. Operators that
return their input columns overwrite any with the same name as an output column, and pass the rest through unchanged.
"""
