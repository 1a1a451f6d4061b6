"""Text corpus preparation for language-model training.

Nothing else in railgauge imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
