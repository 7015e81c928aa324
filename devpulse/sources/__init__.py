"""Input readers: broker payloads, the wire decoder and the stored tables."""
