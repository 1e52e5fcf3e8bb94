"""Text corpus preprocessing for language model training.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Both may contain duplicates or
nulls: null text is treated as empty, and every input row is treated as a separate document.
"""
