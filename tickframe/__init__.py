"""tickframe: market-microstructure analytics on Spark.

Decodes exchange market-data frames into typed feeds, loads them into keyed
tick tables without duplicates, rolls them up into per-minute metrics and
builds a labelled per-minute feature matrix for direction classification.
Everything is expressed with DataFrame / SQL / Structured Streaming
operations so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
