"""Composed jobs: the manifest preparation and the jobs built around it."""
