"""Spark ML model of education outflow: training set, split, forest, scoring."""
