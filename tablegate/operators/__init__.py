"""DataFrame-to-DataFrame transformations.

An operator that takes ``watches`` evaluates every input row regardless of its ``kind``, and reads
only the settings named in its docstring. Fact tables may contain duplicates and need not be sorted.
"""
