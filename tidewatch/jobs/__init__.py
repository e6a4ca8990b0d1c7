"""Jobs: each takes (spark, data_dir) -- a folder holding the workspace tables
as ``<table>.parquet`` -- runs one operator with its standard parameters,
writes the outputs the job is responsible for, and returns its result.

Time-dependent jobs evaluate at ``AS_OF`` unless told otherwise.
"""

import datetime as dt

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
