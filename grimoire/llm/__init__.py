"""Preparing text corpora for language-model training: deduplication, mixing, packing, cleaning.

Each module holds one operator that takes and returns DataFrames. Every operator reads whole texts,
treats a null text as an empty one, and keeps columns it doesn't know.
"""
