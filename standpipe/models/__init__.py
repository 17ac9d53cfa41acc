"""Models trained on the survey data, exposed as functions from DataFrames to a DataFrame.

Each function fits its model eagerly and materializes intermediate tables in the shared directory.
"""
