"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and keeps its own intermediate
tables under the session's ``spark.checkpoint.dir``.
"""
