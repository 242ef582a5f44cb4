"""Payment-transaction risk analytics on Apache Spark.

Profiles transaction exports, derives a customer proxy risk label from
recency, frequency and monetary value, measures feature evidence, trains and
compares classifiers, and scores requests in batch or as a stream.
"""

__version__ = "0.1.0"
