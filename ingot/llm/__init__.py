"""Training-data operations: filtering, de-duplication, tokenizing, packing and sharding of text corpora."""
