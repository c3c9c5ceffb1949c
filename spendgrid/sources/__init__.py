"""Readers, cleaning and writers of billing exports and the small catalog tables."""
