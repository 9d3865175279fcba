"""Preparing text corpora for language-model training.

Each module holds one job: chat formatting, compressed token files, main-text extraction,
source mixing, toxicity scoring, language-model scoring, sequence packing, quality rules, near
and exact deduplication. ``reports`` derives per-row digests from their outputs.
"""
