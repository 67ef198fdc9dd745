"""Readers for the catalog tables and decoders for raw capture, skeleton and pose files."""
