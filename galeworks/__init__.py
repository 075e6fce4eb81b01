"""galeworks: tract-level hurricane loss analytics on Spark.

Aid registrations, census and vulnerability tables, storm tracks and tract
polygons become one feature table per tract and disaster; regressors are
trained and audited on it, all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
