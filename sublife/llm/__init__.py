"""Preparing text for language-model training.

Each module holds one operator with its own general interface and the function
of (spark, root) that applies it to a whole table under ``root``.  Shared parts:
``words`` hashes words in bulk, ``storage`` writes intermediate tables into the
shared folder, ``components`` labels connected components.
"""
