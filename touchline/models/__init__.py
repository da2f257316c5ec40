"""Ratings, rankings and machine learning models built on the gold layer."""
