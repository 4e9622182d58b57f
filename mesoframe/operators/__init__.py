"""Relational building blocks: decoding, deduplication, sequences, loads."""
