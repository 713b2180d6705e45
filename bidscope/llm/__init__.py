"""Training-data operators: deduplication, scoring, search, packing and binary output of text corpora."""
