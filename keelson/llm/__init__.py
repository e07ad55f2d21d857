"""Operators that prepare text corpora for training language models.

Sharding, near-duplicate removal, exact vector search, token counts, source
mixing, toxicity and quality scores, subword segmentation, document
fingerprints and URL rules. Nothing else in the library imports this package.
"""
