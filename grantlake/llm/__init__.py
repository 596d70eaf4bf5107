"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Operators take DataFrames, and document operators expect ``doc_id`` and ``text`` columns. The rest
of the library doesn't depend on this package.
"""
