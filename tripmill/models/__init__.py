"""Models trained on typed trips.

Each model is fitted to a bounded-size summary computed by a single aggregation over all training trips,
so the cost of fitting does not grow with the data and no sampling is needed.
"""
