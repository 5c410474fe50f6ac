"""The jobs. Each takes a session and a data folder, and returns its result as a DataFrame.

A job that stores tables also takes ``output_dir``; without one it writes to a new folder under the
session's checkpoint folder.
"""
