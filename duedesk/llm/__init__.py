"""Corpus preparation for language model training: extraction, filtering, deduplication and encoding.

Nothing else in duedesk imports this subpackage. Unlike the circulation jobs, it runs Python on the executors.
"""
