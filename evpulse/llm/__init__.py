"""Training-data operators: near-duplicates, decontamination, filtering, tokenisation and sharding of text corpora."""
