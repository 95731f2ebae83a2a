"""Preparing text corpora for training language models: cleaning, scoring, deduplicating,
formatting, sharding and packing of documents, conversations and crawled pages."""
