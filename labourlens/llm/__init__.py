"""Operators that prepare text corpora for language-model training: rules
and classifiers for quality, near-duplicate and repeated-passage removal,
page text extraction, archives, source mixing, language-model scoring,
vector search and sequence packing.

Each module holds one operator with its own general interface; ``jobs``
applies them to the tables of a data folder.
"""
