"""Prepare a text corpus for training a language model: filter, deduplicate, score, pack, archive.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as empty, and text is always processed without truncation.
* IDs may be null or duplicated. Rows with the same ID and text are one document with one result.
* Other columns are never read, regardless of name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
