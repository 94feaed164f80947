"""Feature engineering for raw payments: derived features and the fitted steps that encode them."""
