"""Timesheet aggregation, client registry maintenance and reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from hourbook.settings import Period, Settings
from hourbook.sources.tables import Tables

__all__ = ["Period", "Settings", "Tables"]

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
