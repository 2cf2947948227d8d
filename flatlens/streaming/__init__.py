"""Structured Streaming jobs that update tables incrementally as listings and changes arrive.

Listings can arrive months late and duplicates after any delay. All must be handled, so no job sets a watermark. Each
job stores its checkpoint and tables in one folder, and resumes from there without losing or duplicating rows.
"""
