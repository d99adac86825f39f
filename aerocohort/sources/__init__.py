"""Readers and writers: input tables, stored results, CSV folders, catalogs and databases."""
