"""Normalize airline-specific sheet layouts into canonical events and match them to related records."""
