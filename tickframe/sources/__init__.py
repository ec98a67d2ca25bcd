"""Readers for the raw feed tables, decoders for saved responses, and sinks."""
