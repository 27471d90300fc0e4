"""Prepare web pages and documents as training data for language models.

Functions that run on executors are pickled by value, so executors need NumPy, PyArrow, xxhash and tokenizers, but not
this package. Those functions must not depend on Meterhouse code outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
