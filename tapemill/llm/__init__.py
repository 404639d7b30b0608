"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` and handles edge cases consistently:

* null text is treated as an empty string, and empty input produces empty output;
* ``doc_id`` may be null or duplicated: each input row gets its own result, based on its own text;
* operators that require integer ids raise TypeError for any other type;
* other columns never affect the result, and are overwritten if they share a name with an output column;
* texts are never truncated, and memory usage is proportional to the longest one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
