"""Reusable DataFrame transformations that take no storage paths and write no outputs."""
