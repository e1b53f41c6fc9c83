"""Composed jobs: the consolidation pipeline, its stages, audits and refresh logic."""
