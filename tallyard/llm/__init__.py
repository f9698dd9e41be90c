"""Turn a corpus of documents and conversations into training data for language models.

Each module implements one DataFrame operator; :mod:`tallyard.llm.queries` applies them to the
source tables. Nothing else in the library depends on this package.
"""
