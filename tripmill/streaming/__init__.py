"""Structured Streaming jobs.

Each call processes all available input and then returns, so it can be run from a scheduler. Offsets
and state are stored in the `checkpoint` directory, so the next call resumes without data loss or
double counting, even after a crash.
"""
