"""Reusable DataFrame operators over phase tables."""
