"""Industry analysis: tabulations, hierarchy rollups, clustering and market concentration."""
