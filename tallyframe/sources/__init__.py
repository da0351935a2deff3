"""Typed table reading, sinks, the feature-block store and shared work folders."""
