"""Training-data operators: de-duplication, filtering, scoring, packing and sharding of text corpora."""
