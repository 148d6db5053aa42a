"""Readers for input tables and directory trees, and writers that replace outputs atomically."""
