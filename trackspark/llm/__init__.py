"""Text preprocessing for language-model training: filtering, deduplication, privacy, tokenisation and search."""
