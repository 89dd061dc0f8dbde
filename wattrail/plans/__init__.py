"""Whole jobs: ingest, reports and fleet analyses built from the operators."""
