"""Text preprocessing for LLM training: filtering, deduplication, tokenization and chat formatting.

Spark handles partitioning, joins and grouping; NumPy and Arrow do the computation within tasks.
Nothing else in the library depends on this package.
"""
