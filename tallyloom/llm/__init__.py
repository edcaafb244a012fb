"""Prepare text for training language models: filter, deduplicate, score, mix, pack and shard.

Nothing else in the library imports this package. Its task functions are pickled by value, so the
executors need NumPy, PyArrow, xxhash, zstandard and tokenizers, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
