"""Text corpus preparation for language model training: deduplication, filtering, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Reporting operators read only their
documented columns, and operators that filter or rewrite documents preserve the input columns exactly, so extra
columns may have any name.

Code that runs in Python workers is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
