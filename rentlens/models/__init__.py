"""Rent models. Each family trains all seeds, folds and hyperparameter sets in shared passes."""
