"""Totals per key: final, running, smoothed and resumed from saved state."""
