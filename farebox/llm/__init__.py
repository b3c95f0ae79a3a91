"""Operators that prepare a text corpus for training language models, all as Spark jobs."""
