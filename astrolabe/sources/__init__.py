"""Readers, validators and writers for the survey's raw tables."""
