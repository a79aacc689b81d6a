"""Reusable relational building blocks, each a lazy DataFrame transformation."""
