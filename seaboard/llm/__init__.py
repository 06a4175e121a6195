"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any other columns); ``queries`` applies them to stored tables.
Texts are read whole, inside the tasks that scan them, and only hashes,
counts and decisions are shuffled where the method allows it.
"""
