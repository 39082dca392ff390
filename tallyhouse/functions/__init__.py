"""Expressions shared by the operators: text parsing, measures and sketches."""
