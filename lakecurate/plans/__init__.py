"""Whole jobs composed from the operators, and ready-made queries over them."""
