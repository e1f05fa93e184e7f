"""Jobs that modify the stored tables.

A ``validate_*`` function determines the outcome of each request in a feed. A step takes a ``Store``
and stages the changes for requests that the store hasn't processed yet. A job runs one or more steps
and publishes them as one version in ``store_dir``; without a ``store_dir`` it is a dry run in scratch space.
"""
