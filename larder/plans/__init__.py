"""Whole jobs: subset building, typed ingest, training, and the catalogue
jobs that run operators over a folder of catalogue tables."""
