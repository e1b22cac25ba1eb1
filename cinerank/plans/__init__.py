"""Whole reports, the commands that write them, and named jobs."""
