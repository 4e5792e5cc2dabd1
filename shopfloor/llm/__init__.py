"""Operators that prepare text for training language models: archives, quality rules,
token counts, packing, duplicate removal, tokenization, URL filters and sanitisation."""
