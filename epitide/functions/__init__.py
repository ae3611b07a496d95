"""Column expressions, plus NumPy kernels for smoothing and cluster initialization."""

from pyspark import cloudpickle

from epitide.functions import holt_winters

# Pickle the kernel by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(holt_winters)
