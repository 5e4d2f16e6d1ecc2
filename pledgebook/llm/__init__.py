"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its NumPy code is pickled by value and shipped
with Spark tasks, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
