"""Location analytics for cafes and restaurants on Apache Spark.

Turns stored business listings, transit feeds and census areas into per-site features, model-ready
vectors and scores for proposed locations.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
