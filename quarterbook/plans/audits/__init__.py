"""Queries that audit and profile the inputs."""
