"""Jobs that change tables or publish files.

Each takes a session and ``data_dir``, which is a warehouse or, for a trial run, a plain folder of
input tables. Each returns a DataFrame that describes what it did.
"""
