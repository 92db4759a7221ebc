"""Operators that turn a document corpus into training data: filtering, copies, mixing, tokens, shards and search."""
