"""Cluster-based anomaly detection for two-dimensional points on Spark.

The package reads raw CSV point lines, keeps the current version of each
line, parses it into a clean numeric point, rescales every file to the unit
square, clusters it with k-means and flags two kinds of outliers:

* points in clusters that come after the first large drop in cluster size
  (the small-cluster check), and
* points whose squared distance to their centre is large compared with their
  cluster's mean squared distance (the distance check).

Everything is expressed as DataFrame transformations; the caller owns the
SparkSession.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python tasks (Arrow UDFs,
# grouped pandas steps) are shipped to the workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_GAP_RATIO = 5.0
DEFAULT_DISTANCE_RATIO = 8.0
DEFAULT_MAX_ITER = 300
DEFAULT_SEED = 42
DEFAULT_TOLERANCE = 1e-4
MAX_K = 2000
