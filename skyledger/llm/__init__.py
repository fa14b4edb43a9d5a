"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and sharding.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Operators that add columns preserve all input rows and columns, but overwrite existing columns of the same name.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.
- Results don't depend on how the input is partitioned.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
