"""Operators for preparing text corpora, page captures and embeddings for model training."""
