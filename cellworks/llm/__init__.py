"""Text preprocessing for LLM training: labelling, deduplication, tokenization and packing."""
