"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
follow these conventions:

* Null text is treated as empty, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Operators that preserve input columns overwrite any whose name matches an output column.
  Other columns never affect the result, regardless of their names.
* IDs should be unique and non-null. Each operator documents how it handles duplicate or null IDs.
* Intermediate tables are written to ``spark.checkpoint.dir``, so an executor failure only loses
  its running tasks. Write the result inside a ``staging_scope`` to clean them up.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
