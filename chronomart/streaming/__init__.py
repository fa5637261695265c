"""Streaming jobs that incrementally update tables from incoming files, applying each batch exactly once."""
