"""Structured Streaming forms of the jobs.

Messages arrive from Kafka (``sources.topics.kafka_stream``) or from landed
record files replayed in arrival order (``sources.topics.record_file_stream``).
Each stream keeps its source positions and state in its checkpoint folder, so a
restart resumes where it stopped.
"""
