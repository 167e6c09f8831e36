"""Batch jobs and reports, composed of sources and operators."""
