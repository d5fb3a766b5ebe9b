"""eventlake: a Spark-native lake for order, payment and user event streams.

Raw JSON events are archived by topic and event hour (bronze), normalised
into one partitioned Parquet table (silver) and summarised per day (gold).
Everything is expressed with DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"
