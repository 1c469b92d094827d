"""Operators for preparing text corpora: cleaning, deduplication, tokenising,
packing and nearest-neighbour search over Spark tables."""
