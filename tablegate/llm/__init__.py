"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Each module is one Spark job over a table of documents or pages. ``kernels`` contains the array operations
that run inside the jobs' tasks, and ``queries`` binds the jobs to the tables in a data directory.
Nothing else in the library depends on this package.
"""
