"""Preparation of training text for language models, at corpus scale.

One module for each step: URL rules, page text, licence notices, quality, near copies (by
fingerprints and by shared shingles), source mixing, sharding, fingerprints, packing, nearest
vectors, and shared openings and repairs of conversations. ``jobs`` applies steps to whole tables.
"""
