"""Column expressions: business rules, text cleaning, time handling and payload decoding.

All of them are built-in Spark expressions, so they run inside whole-stage code generation;
``functions.sql`` registers the rules as SQL-bodied functions, which Catalyst inlines the same
way. ``functions.python`` (and the exact-rounding step in ``functions.numeric``) are the only
places where Python runs, on Arrow batches, for logic no expression can state.
"""
