"""Prepare text corpora for training language models: extract, filter, deduplicate, score, mix, pack and encode.

Nothing else in the library imports this subpackage.
"""
