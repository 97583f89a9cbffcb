"""Composite jobs: the staging pipelines, the warehouse refresh and the reports."""
