"""Fitted state: preprocessing, customer aggregates, segmentation and classifiers."""
