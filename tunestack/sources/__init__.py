"""Readers for the input tables and for raw playlist exports."""
