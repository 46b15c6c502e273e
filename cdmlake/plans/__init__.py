"""Declarative contracts of the target tables."""
