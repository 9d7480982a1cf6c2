"""End-to-end jobs that compose the operators over a folder of landed tables."""
