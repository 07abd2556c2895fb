"""Readers for the landed feeds, dictionaries and loader inputs."""
