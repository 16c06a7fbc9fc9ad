"""Text corpus preparation for language model training: filtering, deduplication, archives, token counts and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, they
preserve all input rows and columns, and a result column replaces any input column of the same name.
"""
