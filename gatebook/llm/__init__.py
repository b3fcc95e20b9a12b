"""Text preprocessing for language model training: extract, filter, deduplicate, pack, shard."""
