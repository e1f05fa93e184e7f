"""Structured Streaming jobs that update a store as feed files arrive.

Each micro-batch commits one version of the store. By default a job processes the available files and
stops, and the next run with the same ``store_dir`` resumes from its checkpoint. No job uses a watermark:
late events are always processed, and duplicates are detected however late they arrive.
"""
