"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a corpus folder.  Sizes, counts and statistics always
cover every row and whole texts.
"""
