"""Column expressions for text, label lines, per-class vectors and scores."""
