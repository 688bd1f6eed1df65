"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text`, and all handle edge cases consistently:

- Null text is treated as an empty string, and long texts are never truncated.
- Rows with the same `doc_id` and `text` count as one document. They get the same results, and filters keep at most
  one of them. A null `doc_id` is treated as a regular id.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
