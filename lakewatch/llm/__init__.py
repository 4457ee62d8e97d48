"""Operators for preparing text corpora: filtering, deduplication, mixing, packing, scoring and search.

Functions that run inside tasks travel to the executors with the job, so only
the submitting machine needs this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
