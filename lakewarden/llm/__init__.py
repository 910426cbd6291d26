"""Preprocessing of text corpora and conversations for language model training.

The operators share these conventions:

- Every input row is a document, including duplicate rows and rows with a null id. Null text is
  treated as empty, and null ids sort last.
- Columns that an operator does not use are ignored or passed through, regardless of their names.
  A column added by an operator overwrites any existing column with the same name.
- Intermediate results are stored under ``spark.checkpoint.dir``, so an executor failure only
  requires rerunning its in-flight tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
