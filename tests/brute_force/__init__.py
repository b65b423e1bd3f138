"""Brute-force, single-machine reference implementations of every job. They share no code with the library."""
