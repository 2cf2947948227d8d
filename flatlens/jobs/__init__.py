"""Batch jobs. Each takes a session, an input directory and an output directory, and returns a run summary.

The validation, exploration, cleaning and ingest jobs read a directory of raw sources. The others read a warehouse
written by earlier jobs, normally the same one they write to.
"""
