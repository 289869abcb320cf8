"""DataFrame transformations.

Unless documented otherwise, ``records`` are import records with Silver column names and a positive
``value_usd``, and ``totals`` are their sums per year, state and product. Keys are used as is, so
null is treated as a regular key value. Records are always aggregated before they are ranked or
compared, so map-side aggregation mitigates skew from a dominant state or product.
"""
