"""Feature encoding and selection, regressors, hyperparameter search and model explanations."""
