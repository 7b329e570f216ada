"""Classifiers as Spark ML estimators and models."""
