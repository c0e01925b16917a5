"""Helpers that every layer uses: sessions, size checks, concurrent actions and DataFrame idioms."""
