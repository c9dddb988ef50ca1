"""Readers: register lines, archives of the landing area and the dimension tables."""
