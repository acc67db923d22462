"""Whole jobs: read a folder of input tables and return a result DataFrame."""
