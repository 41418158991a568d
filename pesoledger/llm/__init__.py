"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` unless documented otherwise. Those that add
columns overwrite any with the same name and pass the others through; the rest read only their
documented columns. Null text is treated as empty, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
