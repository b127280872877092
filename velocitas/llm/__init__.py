"""Preparation of text corpora for language models.

Duplicates, secrets, personal data, toxicity, tokenizing, packing, nearest
neighbours and URL filters, each as an operator on DataFrames.
"""

import sys

from pyspark import cloudpickle

# Ship these modules' functions with the tasks that run them, so Python
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
