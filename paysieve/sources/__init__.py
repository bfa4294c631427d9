"""Readers and writers for input tables, CSV exports, JSON requests, model releases and output tables."""
