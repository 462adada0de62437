"""Reports on customer behaviour, product performance and sales trends.

Each report takes either the gold ``Star`` or order lines (silver sales with business column names).
The latter contain every order line exactly once, even if it has no matching customer or product
in the dimensions.
"""
