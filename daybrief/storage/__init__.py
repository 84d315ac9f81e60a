"""Parquet tables that tolerate reruns and interrupted writes, on any Hadoop-compatible file system.

Each table assumes a single writer and a file system with atomic directory renames.
"""
