"""Readers, cleaners and writers for the feeds and the stored tables."""
