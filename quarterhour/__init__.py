"""Profile, repair and analyse regular-interval metered time series on Spark.

The library turns raw extracts of 15-minute metered rates and hourly prices into
clean, gap-free series and derives supply and demand measures from them.  Every
operator is a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, keyed by series so that one series and a million use the same plan.
"""

__version__ = "0.1.0"
