"""The jobs. Each takes a session and a data folder, and returns its result as a DataFrame.

Jobs that store tables take an ``output`` folder. Without one they use a new folder inside the
cluster's shared folder.
"""
