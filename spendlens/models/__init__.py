"""Feature preprocessing, and model training, explanation and persistence."""
