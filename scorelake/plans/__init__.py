"""Whole jobs: the layered score pipeline and the named report jobs."""
