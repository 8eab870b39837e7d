"""Readers for captures, flow files and attack lists."""
