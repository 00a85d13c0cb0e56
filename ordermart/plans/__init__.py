"""Batch jobs for the data mart, with one package per pipeline stage."""
