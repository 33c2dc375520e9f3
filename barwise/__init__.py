"""barwise: daily market time series as Spark DataFrame operators.

Bars from market-data vendors become quality-gated feature tables with
technical indicators; prediction logs become forecast-error and drift
reports; predictions, closes and broker holdings become order plans.

Layout:

* ``barwise.sources``   -- table readers with declared schemas, writers and exports
* ``barwise.functions`` -- column expressions (strict dates, labels, log names, exact decimals)
* ``barwise.operators`` -- DataFrame -> DataFrame operators keyed by symbol, log or account
* ``barwise.plans``     -- the jobs: feature build, training, scoring, monitoring, trading
* ``barwise.streaming`` -- Structured Streaming versions of the daily increments
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Grouped pandas operators ship their functions to Python workers. Pickling the
# package's functions by value lets executors run them without barwise being
# installed on every worker.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
