"""Readers, decoders and writers for the raw captures and the stored tables."""
