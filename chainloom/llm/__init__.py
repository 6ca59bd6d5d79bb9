"""Prepare text corpora for language model training: clean, deduplicate, score, mix, encode."""
