"""Readers, writers and catalog helpers for the lake's zones."""
