"""Shared helpers for operators: SQL expression builders and NumPy routines for model-fitting tasks."""
