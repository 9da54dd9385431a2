"""Analyses implemented as DataFrame transformations that process any number of races at once."""
