"""Readers and writers: the raw export, reference tables, layer tables and file copies."""
