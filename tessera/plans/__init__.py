"""Whole jobs: read named tables from a folder, compose operators, save reports."""
