"""Readers of raw inputs: report grids from files, the brand dictionary, counter files."""
