"""Spark jobs that exchange data with a fleet of weighing and labelling machines."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so they are serialized with their tasks. The package then
# only needs to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
