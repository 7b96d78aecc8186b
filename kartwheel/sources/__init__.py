"""Readers and writers for shop tables, request logs and catalog files."""
