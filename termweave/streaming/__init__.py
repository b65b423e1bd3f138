"""Building blocks for streams with late, duplicate and out-of-order rows.

Late rows must never be dropped, so watermarks cannot be used to evict state from a state store. State
is kept in Parquet tables instead, and each micro-batch reads only the part that it can affect.
"""
