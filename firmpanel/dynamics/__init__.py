"""Firm dynamics: register entries, exits and attribute changes over time."""
