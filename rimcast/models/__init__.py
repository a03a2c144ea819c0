"""Matchup outcome classifiers: feature encoding, training, tuning, explanation and persistence."""
