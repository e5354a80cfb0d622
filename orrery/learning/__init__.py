"""Models trained on runs and ratings for review queue prioritization and capacity planning."""
