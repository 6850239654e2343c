"""Learning the scoring multipliers from labelled outcomes."""
