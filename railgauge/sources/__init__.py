"""Readers and writers for paths on any file system that Spark can access."""
