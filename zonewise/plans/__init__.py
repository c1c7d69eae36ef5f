"""Pipelines: the flight, viewing and customer jobs as DataFrame plans."""
