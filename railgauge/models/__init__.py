"""Statistical and machine learning models. Results are deterministic for a given input."""
