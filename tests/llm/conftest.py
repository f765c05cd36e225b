"""Fixtures shared by the corpus tests; rows here are made up for the tests."""
