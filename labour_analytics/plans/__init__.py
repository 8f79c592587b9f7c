"""Analyses and jobs: survey DataFrame functions and their table-folder entry points."""
