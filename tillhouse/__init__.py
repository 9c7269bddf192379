"""Spark pipelines that turn retail sales, expense and employee events from broker topics into profit reports."""

__version__ = "0.1.0"
