"""Machine learning models trained on ratings, the tag genome and free-text tags."""
