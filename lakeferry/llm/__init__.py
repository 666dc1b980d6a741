"""Prepare a text corpus for LLM training. The rest of the library does not depend on this."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
