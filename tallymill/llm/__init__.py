"""Operators that turn a table of documents into training data for language models.

Unless its docstring says otherwise, an operator reads the `text` column, treats null text as an empty string and
duplicate rows as separate documents, and passes other columns through. Output columns overwrite existing columns of
the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
