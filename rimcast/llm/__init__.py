"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in rimcast depends on this subpackage. Operators that evaluate individual rows return
their input with added columns, overwriting any input column of the same name.
"""
