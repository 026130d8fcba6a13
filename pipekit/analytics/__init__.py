"""Parsers, reports and models for rides, sensors, words, payments, scores and people."""
