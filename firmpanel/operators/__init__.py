"""Data preparation steps as ``DataFrame -> DataFrame`` transforms, and utilities for data skew."""
