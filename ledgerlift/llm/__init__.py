"""Operators that prepare text for training language models.

Each module holds one operator on a DataFrame; ``jobs`` applies them to the
``documents`` and ``pages`` tables of a folder.

Functions that run in Python workers are sent there with their code, so the
executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
