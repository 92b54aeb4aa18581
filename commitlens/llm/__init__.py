"""Preparation of text corpora for language-model training.

Ten operators (near-duplicate classes, token counts, nearest neighbours,
source mixing, chat formatting, page text, quality rules, toxicity, token
files and sequence packing), each in a module of its own, and ``jobs``, which
runs them over a folder of Parquet tables.
"""
