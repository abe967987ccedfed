"""Training, persistence, scoring and evaluation of embedding models."""
