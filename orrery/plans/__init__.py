"""Jobs that modify the stores.

Each job takes store paths and the current time. Its dry runs are defined alongside it: they take
a folder of tables, run the real job on scratch stores backed by that folder and return the result.
"""
