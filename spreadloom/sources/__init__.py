"""Readers that normalize landed files in any vendor layout to standard bars and ticks."""
