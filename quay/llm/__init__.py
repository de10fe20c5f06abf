"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
