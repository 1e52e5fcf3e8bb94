"""Causal analysis of state support: treatment assignment, matching and effects on equity."""
