"""Readers: landed tables, landing-folder listings and CSV folders."""
