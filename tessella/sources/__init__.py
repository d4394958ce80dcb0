"""Readers and writers: binary image records, tiles, filter banks, run settings."""
