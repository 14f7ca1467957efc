"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`deskqa.llm.jobs` applies them to a
folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
