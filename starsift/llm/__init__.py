"""Preparation of language-model training corpora: filtering, deduplication, scoring, mixing, packing and search."""
