"""Readers and writers for the site's tables and message folders."""
