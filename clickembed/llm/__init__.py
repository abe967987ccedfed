"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing and packing.

Operators take and return DataFrames. Those that score or classify documents return every input row with result
columns appended, replacing any input columns of the same name. Null text is treated as empty.
"""
