"""rollcall: attendance and absence warehouse jobs on Apache Spark.

Landed meeting exports, team calendars and employee tables become daily present and
absent hours, a star schema with a versioned employee dimension, data-quality tables
and reports. Start with `rollcall.jobs`, which holds one `(spark, root)` function per job.
"""

__version__ = "0.1.0"
