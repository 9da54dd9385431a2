"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Spark handles all partitioning and shuffling. Computations that SQL cannot express run in NumPy on blocks of bounded
size. Every task is a pure function of its input, so retries produce the same rows.

The rest of the library does not depend on this subpackage.
"""
