"""Scalar and aggregate Column rules shared by the operators."""
