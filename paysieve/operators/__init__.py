"""Reusable distributed DataFrame operators, independent of storage paths."""
