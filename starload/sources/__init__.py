"""Readers for published source data: download pages, ZIP archives, text files and lookups."""
