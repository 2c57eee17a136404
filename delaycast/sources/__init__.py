"""Readers and writers for the flight feed, daily weather and airport list."""
