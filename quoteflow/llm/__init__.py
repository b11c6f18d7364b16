"""Text-corpus operators: cleaning, deduplicating, encoding, searching and packing documents.

Every job takes ``(spark, base_dir)`` and reads ``documents`` or ``embeddings``
there; the operators behind the jobs take DataFrames.
"""
