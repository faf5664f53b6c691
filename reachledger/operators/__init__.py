"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that rank, iterate or detect hot keys eagerly compute an intermediate result when called.
"""
