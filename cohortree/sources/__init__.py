"""Readers and writers. Every location is a path or URI that Spark can open."""
