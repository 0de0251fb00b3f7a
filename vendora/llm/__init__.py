"""Jobs that turn raw web text into training data for language models.

Each module holds one operator with a general interface (any DataFrame, named
columns) and the thin job that applies it to a whole table of a corpus folder.

Functions that run inside tasks travel with the job, so executors need the
Python libraries these modules import but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
