"""Readers and writers at the edges: landed pages, topics, the lake and the catalog."""
