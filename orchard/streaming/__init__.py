"""Structured Streaming versions of jobs whose input keeps arriving.

Each job reads a table folder as a file stream, keeps its aggregation state
in the checkpoint folder (so a restart resumes without counting a row
twice) and writes a new version of the result table after every micro-batch.
"""
