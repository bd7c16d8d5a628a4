"""Readers and writers for order files, the warehouse database and scratch space."""
