"""Pipelines that build and maintain the source database and the warehouse."""
