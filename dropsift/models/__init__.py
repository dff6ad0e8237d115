"""Models that predict unknown domain attributes."""
