"""Operators that prepare a text corpus for training language models."""

from pyspark import cloudpickle

import linkloom

# Serialise task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(linkloom)
