"""Operators for preparing text corpora: extraction, scoring, deduplication, mixing and output.

Each module holds one operator with its own general interface; ``corpus_jobs`` applies them to
the tables of a data folder. Functions that run on executors travel with the job, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
