"""pulsepost: Spark-native analytics for posts from a federated microblogging network.

The package turns a topic of JSON post messages into event-time aggregates,
user and daily reports, and a TF-IDF sentiment classifier. Every operator is a
``DataFrame -> DataFrame`` function, so the same transform serves a batch table
and a Structured Streaming query; I/O lives in :mod:`pulsepost.sources`.
"""

__version__ = "0.1.0"
