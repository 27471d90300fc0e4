"""Data tests, profiles and monitors."""
