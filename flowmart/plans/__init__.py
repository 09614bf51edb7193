"""Runs and jobs: read the source tables or files, apply operators, store or publish."""
