"""Operators that prepare text corpora for training language models.

All operators take documents (rows with ``doc_id`` and ``text``) and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Rows with the same id and text count as one document, and each gets that document's result. Rows
  that share only the id are different documents. Null ids are valid and sort last.
* Other columns may have any name. Operators that return the input rows nest them in the struct
  column ``document``, alongside the result columns.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
