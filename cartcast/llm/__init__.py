"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding."""
