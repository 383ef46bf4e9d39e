"""Structured Streaming runners: the collector, replay removal and running reports."""
