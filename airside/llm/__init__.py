"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and tokenization.

Operators take DataFrames with a ``text`` column. Unless documented otherwise, null text is treated as
empty, each input row produces one output row, and other columns pass through unchanged, except that
an output column replaces an input column of the same name. The rest of the library does not depend on this package.
"""
