"""Whole analyses built from the operators, and the runnable jobs over a folder of tables."""
