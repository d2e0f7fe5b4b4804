"""Source consolidation and duplicate loan detection."""
