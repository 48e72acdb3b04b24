"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, ignores
other columns, treats null text as empty and returns one row per input row. Ids may be duplicated
or null, so ``doc_id`` and ``text_hash`` together identify the input rows that a result refers to.
"""
