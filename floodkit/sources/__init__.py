"""Readers of the input tables and writers of output datasets."""
