"""The streaming pipeline: producer, consumer, and tables updated from the topic."""
