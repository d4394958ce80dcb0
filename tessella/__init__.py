"""tessella: image featurization, linear classifiers and clustering as Spark jobs.

Binary image records are decoded, featurized (gray pixels, random-filter
convolution, rectification, pooling, standardization), fitted with
least-squares, ridge or k-means models, and scored, with every step a
DataFrame-in, DataFrame-out function. Dense per-row math runs in NumPy over
Arrow batches inside Spark tasks; Spark does the partitioning, shuffles and
aggregation, and only model-sized results reach the driver.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Kernels and Arrow UDFs defined in this package are shipped to Python
# workers by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
