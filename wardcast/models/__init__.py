"""Feature encoding, logistic regression, model evaluation and model persistence."""
