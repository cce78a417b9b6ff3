"""Operators for preparing training text: extraction, scoring, deduplication,
decontamination, search and packing.

Every operator takes DataFrames and column names, reads only the columns it is
told to read, and returns its own columns, so extra input columns of any name
do no harm. ``queries`` holds the jobs over a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
