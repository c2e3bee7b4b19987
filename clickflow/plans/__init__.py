"""End-to-end batch jobs: each takes a session and a folder of input tables."""
