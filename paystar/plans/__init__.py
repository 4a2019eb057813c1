"""Jobs and report datasets built from the operators.

Each ``run_*`` function takes a session and the folder holding the raw tables
and returns a DataFrame; the other public functions take DataFrames.
"""
