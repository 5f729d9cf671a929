"""cognilake: psychometric analytics for cognitive-assessment data on Apache Spark.

Raw game plays (one row per play, trials in a JSON payload) are turned into
validated trial data and per-play scores, screened for guessing, outliers,
skew and poor reliability, and summarised by correlation, factor and
resampling analyses.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

# Functions that run inside Python workers (mapInPandas, applyInPandas) are shipped by value, so
# executors need no installed copy of this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
