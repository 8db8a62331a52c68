"""Classifier training: feature vectors, regularized logistic regression and hyperparameter search."""
