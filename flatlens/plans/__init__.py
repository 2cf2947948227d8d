"""Ready-made queries: each takes a session and a folder of raw sources, and composes the operators into one answer.

A query that stores something also takes an ``output_dir``; without one, its files last until the application ends.
Most queries have an independent definition in plain SQL under ``sql/``, which the tests compare them with.
"""
