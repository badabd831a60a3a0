"""Tokenise documents and pack them into training sequences of a fixed capacity."""
