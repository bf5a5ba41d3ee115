"""Corpus preparation for language-model training: extraction, filtering, de-duplication,
personal data, mixing, tokens and vector search.

Each module holds one operator with a DataFrame interface and the named query
``(spark, root)`` that applies it to a whole table of the corpus.
"""
