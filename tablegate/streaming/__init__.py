"""Streaming equivalents of the batch operators.

Each job stores its checkpoints and output under one root folder. Restarting a job with the same root
resumes where it stopped, with no lost or duplicate output.
"""
