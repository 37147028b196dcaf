"""Whole jobs: each reads the landed tables of a folder and returns or writes its result."""
