"""End-to-end jobs over a folder of squad tables: each takes a Spark session and
the folder, and returns its result as a DataFrame.  Jobs that store data write
under the session's shared folder (``spark.checkpoint.dir``)."""

import datetime as _dt

# Cut-off date of the standard players report.
REPORT_DAY = _dt.date(2025, 1, 1)
