"""Operators that turn a text corpus into training data for language models.

Unless otherwise documented, documents are rows with an integer ``doc_id`` and a ``text``, and
words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
