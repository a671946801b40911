"""Storage-agnostic DataFrame transformations.

Most are lazy. Those that detect hot keys, check a size or iterate trigger Spark jobs when they are called.
"""
