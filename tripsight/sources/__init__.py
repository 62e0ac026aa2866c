"""Readers and writers for booking exports, lookups, requests and reports."""
