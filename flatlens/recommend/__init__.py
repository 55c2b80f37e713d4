"""Matching buyer profiles with listings."""
