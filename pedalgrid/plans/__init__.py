"""Composed jobs: the gold build, reports, model comparison and analysis."""
