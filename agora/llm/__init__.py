"""Preparing text corpora for language-model training: deduplication, decontamination,
quality, toxicity, secrets, URL and chat processing, fingerprints and tokenization.

Functions that run in Python workers are shipped by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
