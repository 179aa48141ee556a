"""DataFrame transformations.

Order-dependent operators take *events*: rows with their event time in ``us`` (epoch microseconds) and
their ordering key in ``at`` (see ``radiofleet.functions.clock``).
"""
