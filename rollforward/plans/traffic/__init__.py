"""Batch processing of the web traffic topic: decoding, geolocation, sessionization and reporting."""
