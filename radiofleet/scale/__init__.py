"""Skew-resistant primitives that give exact results and stay parallel when one key holds a large share of the rows.

A plain window, ``percentile`` or interval join processes each key in a single task. These primitives avoid that.
"""
