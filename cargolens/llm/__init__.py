"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and the function
of ``(spark, data_dir)`` that applies it to the ``documents`` table of a folder.
"""
