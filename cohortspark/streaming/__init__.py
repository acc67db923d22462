"""Incremental jobs over streams of coded facts."""
