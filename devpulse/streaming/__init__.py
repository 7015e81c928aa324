"""The telemetry application as a stream: landing, window tables and publishing.

Each stage keeps its state in tables and takes later data on the same root, in
any batches and over any number of stops and restarts.
"""
