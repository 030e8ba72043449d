"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as empty, null and
duplicate ids are allowed, and duplicate rows are separate documents. Unless documented otherwise, an operator returns
its input rows with result columns added, overwriting existing columns of the same name. An empty input produces an
empty output. ``milepost.llm.jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
