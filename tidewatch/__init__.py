"""tidewatch: data-observability analytics on Spark.

The state of an observability workspace -- catalog, lineage, monitors, runs,
incidents, tags, configuration objects, audit log, webhooks and trace spans --
is read as DataFrames.  Operators in :mod:`tidewatch.operators` answer lineage,
coverage, fleet and check questions and build change *plans* (one row per
intended mutation); :mod:`tidewatch.plans` commits a plan into the next
snapshot.  Nothing calls an external service.
"""

import sys

from pyspark import cloudpickle

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

# Functions that run in Python workers (pandas UDFs, mapInPandas, stateful
# handlers) are shipped with their code, so executors need not have this
# package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
