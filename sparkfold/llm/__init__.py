"""Corpus operators for language-model training data: deduplication, scoring, packing, scans."""
