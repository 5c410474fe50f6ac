"""Reusable ``DataFrame -> DataFrame`` transformations that are independent of the permit tables."""
