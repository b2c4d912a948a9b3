"""Operators over sample, coefficient and decode tables."""
