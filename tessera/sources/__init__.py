"""Readers, loaders and writers: the edges of every job."""
