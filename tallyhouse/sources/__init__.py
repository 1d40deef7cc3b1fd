"""Readers and writers: export files, input folders, stored tables and scratch space."""
