"""Readers for the broker records, the rule tables and text files."""
