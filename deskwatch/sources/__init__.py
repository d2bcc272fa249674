"""Readers and writers: input tables, CSV, databases, output tables, run folders and stored models."""
