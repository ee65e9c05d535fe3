"""Operators that turn a raw text corpus into training data for language models.

Documents are passed as a DataFrame with ``doc_id`` and ``text``. Each operator reads only the columns listed in
its docstring, so extra columns never conflict with it, regardless of name. Reports have a fixed
schema, and filters preserve the input schema. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
