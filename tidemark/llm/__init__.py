"""Operators for preparing language-model training data: text, web pages, embeddings and token files."""
