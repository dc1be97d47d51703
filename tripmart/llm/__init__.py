"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``source`` ...): quality rules and a co-trained classifier, exact, line and
near-duplicate removal, license detection, source mixing, sharding, sequence
packing, and rebuilding quoted conversations.  ``queries`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
