"""Nutrition catalogue cleaning, diet matching and menu planning on Spark.

Functions of this package used inside pandas UDFs are shipped to Python
workers by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
