"""Contact-centre reporting on Spark: agent activity, dashboard scorecards,
report publishing, data-quality checks, approximations, models and streams."""

import sys

from pyspark import cloudpickle

# The few functions that run in Python workers (name normalisation, export
# read-back) are shipped by value with each task, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
