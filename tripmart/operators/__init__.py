"""DataFrame-to-DataFrame operators.

conform, zones, revenue, audits, analytics, approx, graph and models.
"""
