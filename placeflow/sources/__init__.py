"""Readers that turn files, archives and page bodies into rows."""
