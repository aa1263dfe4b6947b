"""Readers for the feed's inputs: message topics, rule tables and CSV payment logs."""
