"""Price forecasting, model registration and model monitoring as Spark jobs."""

import sys

from pyspark import cloudpickle

from openbell.operators.series import SeriesSpec
from openbell.session import build_session

# Pickle task code by value, so executors need numpy and pandas installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SeriesSpec", "build_session"]
