"""Scoring records with parameters updated by a control stream."""
