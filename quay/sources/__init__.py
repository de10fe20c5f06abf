"""Readers for landing-zone tables and the file formats that land in it."""
