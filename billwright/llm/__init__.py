"""Operators that prepare a text corpus for language model training.

They take DataFrames with ``doc_id`` and ``text``, read no other columns unless documented, and treat
null text as an empty string. ``queries`` applies them to a folder of tables.
"""
