"""Operators that prepare text corpora, embeddings and chat logs for language-model training."""
