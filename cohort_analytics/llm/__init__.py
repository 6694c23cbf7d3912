"""Preparation of text corpora for language-model training: sharding, filtering, deduplication, packing and audits."""
