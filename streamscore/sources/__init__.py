"""Where data comes from: logs (batch and stream), archives and tables."""
