"""Training-data operators: deduplication, scoring, extraction, mixing and
packing of text corpora, each a function of DataFrames."""
