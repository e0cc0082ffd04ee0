"""Operators that turn a crawl into language-model training data: filtering,
deduplication, decontamination, scoring, tokenisation and packing."""
