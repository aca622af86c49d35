"""Card-catalog design analytics on Spark.

Landed catalog entries and set records are merged, filtered to paper-constructed play,
normalized into staging tables, enriched into core tables, exposed as semantic views and
summarized as design reports. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
