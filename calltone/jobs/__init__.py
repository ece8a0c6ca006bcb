"""Batch jobs that read from and write to storage.

Each job validates its inputs before writing and logs the size of its output.
"""
