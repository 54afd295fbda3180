"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with at least ``doc_id bigint`` and ``text string``. They
share the following conventions, and each documents its own edge cases:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text is treated as empty. Text is never truncated.
- Extra columns are passed through, but are overwritten by an output column of the same name.
- Empty input produces empty output with the usual schema.
- Results are independent of partitioning and row order.
"""

from pyspark import cloudpickle

import faultcast

# Serialize UDF code with its tasks, so executors need the third-party libraries but not faultcast.
cloudpickle.register_pickle_by_value(faultcast)
