"""Folding snapshots into history as they land."""
