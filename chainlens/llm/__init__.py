"""Operators that prepare text for training language models: cleaning,
deduplication, decontamination, credential and licence scans, tokenized
output, packing and web archives."""
