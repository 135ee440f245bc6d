"""Text corpus preparation for language model training: cleaning, deduplication, archiving and packing.

Each operator is a module of DataFrame transformations; ``queries`` applies them to the tables in a
directory. Operators read only the columns they reference, so extra columns never cause conflicts,
regardless of their names. Nothing else in the library depends on this package.
"""
