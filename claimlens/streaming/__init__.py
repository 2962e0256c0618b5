"""Incremental jobs over unbounded inputs."""
