"""Clustering, factor analysis and classifiers. Rows stay on the executors; only statistics reach the driver."""
