"""Landed tables, payload decoders, request planning and fetching, and stored layers."""
