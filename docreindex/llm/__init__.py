"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`.jobs` applies
them to stored tables.  ``words`` (vectorised word hashes), ``ranking``
(balanced exact ranks) and ``components`` (connected components) are shared.
"""
