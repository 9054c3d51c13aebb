"""Structured Streaming jobs: feeds processed as they arrive.

Each job takes a streaming DataFrame (any source: files landing in a
folder, a message bus) and output locations, and returns the started
``StreamingQuery`` objects.  State lives in the checkpoint folder, so a
restarted job resumes without loss or double counting.
"""
