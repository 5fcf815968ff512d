"""Operators that turn a raw text corpus into training data for language models.

All operators handle edge cases the same way, unless their own docstring says otherwise:

* Rows with a null id are ignored and excluded from all results.
* Null text is treated as an empty string. Text is never truncated.
* Rows with duplicate ids are each processed, and the result for an id applies to all of them.
* Empty input produces an empty result with the usual schema.
* Only the named input columns are read, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
