"""The random forest: ``training`` grows one as a table of nodes, and ``scoring`` applies it.

``binning`` prepares the features with Spark SQL. ``tasks``, ``splits`` and ``trees`` hold the
NumPy that tasks run on the share of the rows that Spark hands them.
"""
