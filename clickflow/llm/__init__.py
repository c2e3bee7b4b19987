"""Text, vector and token jobs that turn collected documents into model training data."""
