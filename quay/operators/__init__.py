"""Batch operators over landing-zone DataFrames."""
