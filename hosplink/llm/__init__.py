"""Preparing text and embeddings for language-model training: one module per operator.

Functions that run inside tasks travel with the job, so executors need not have this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
